WITH ingest AS (
  SELECT msg_id, epoch_us(ts) AS ts_us, exchange, topic, string_split(topic, '.') AS words, text FROM (
    SELECT DISTINCT msg_id, ts, exchange, replace(routing_key, '/', '.') AS topic, try(decode(body)) AS text
    FROM messages)
), kinds AS (
  SELECT *, CASE
      WHEN len(words) = 3 AND words[1] = 'campusnet' AND words[2] = 'frequencia' AND words[3] <> '' THEN 'counts'
      ELSE 'other' END AS kind
  FROM ingest
), decoded AS (
  SELECT msg_id, words[3] AS site, ts_us, text FROM kinds
  WHERE kind = 'counts' AND text IS NOT NULL
    AND regexp_full_match(text, '\[((\(u?(''[^'']*''|"[^"]*"), [0-9]+\))(, (\(u?(''[^'']*''|"[^"]*"), [0-9]+\)))*)?\]')
), pairs AS (
  SELECT msg_id, site, ts_us, CAST(generate_subscripts(m, 1) AS INTEGER) AS position, unnest(m) AS pair
  FROM (SELECT *, regexp_extract_all(text, '\(u?(''[^'']*''|"[^"]*"), ([0-9]+)\)', 0) AS m FROM decoded)
), parsed AS (
  SELECT msg_id, site, ts_us, position,
         substring(regexp_extract(pair, '\(u?(''[^'']*''|"[^"]*"), ', 1), 2,
                   length(regexp_extract(pair, '\(u?(''[^'']*''|"[^"]*"), ', 1)) - 2) AS type_name,
         CAST(regexp_extract(pair, ', ([0-9]+)\)$', 1) AS BIGINT) AS n
  FROM pairs
), slotted AS (
  SELECT *, CAST((200 * n + total) // (20 * total) AS BIGINT)
       - CASE WHEN 200 * n IN (59 * total, 99 * total, 119 * total, 139 * total, 199 * total) THEN 1 ELSE 0 END AS slots
  FROM (SELECT *, CAST(sum(n) OVER (PARTITION BY msg_id) AS BIGINT) AS total FROM parsed) WHERE total > 0
), requested AS (
  SELECT DISTINCT d.display_serial, make_timestamp((s.ts_us // 60000000) * 60000000) AS window_start
  FROM slotted s JOIN displays d ON d.site = s.site
), chosen AS (
  SELECT display_serial, make_timestamp(epoch_us(window_start)) AS window_start, min(body) AS body FROM responses GROUP BY ALL
), arrays AS (
  SELECT *, coalesce(try(json_type(body)) = 'ARRAY', false) AS is_array FROM chosen
), elems AS (
  SELECT display_serial, window_start, generate_subscripts(e, 1) AS idx, unnest(e) AS elem
  FROM (SELECT *, json_extract(body, '$[*]') AS e FROM arrays WHERE is_array)
), items AS (
  SELECT display_serial, window_start,
         CAST(row_number() OVER (PARTITION BY display_serial, window_start ORDER BY idx) AS INTEGER) AS position,
         elem ->> '$.image' AS image
  FROM elems WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.image') = 'VARCHAR'
), lists AS (
  SELECT DISTINCT site, ts_us // 3600000000 AS h FROM decoded
), hours AS (
  SELECT unnest(generate_series(min(h), max(h))) AS h FROM lists
), refreshed AS (
  SELECT DISTINCT display_serial, epoch_us(window_start) // 3600000000 AS h
  FROM items JOIN requested USING (display_serial, window_start)
), flags AS (
  SELECT d.site, d.display_serial, hours.h,
         EXISTS (FROM lists l WHERE l.site = d.site AND l.h = hours.h) AS received,
         EXISTS (FROM refreshed r WHERE r.display_serial = d.display_serial AND r.h = hours.h) AS refreshed,
         EXISTS (FROM refreshed r WHERE r.display_serial = d.display_serial AND r.h <= hours.h) AS showed
  FROM displays d, hours WHERE d.site IS NOT NULL
)
SELECT site, make_timestamp(h * 3600000000) AS hour_start, count(*) AS displays, count(*) FILTER (WHERE received) AS received,
       count(*) FILTER (WHERE refreshed) AS refreshed, count(*) FILTER (WHERE showed) AS showed
FROM flags GROUP BY site, h
