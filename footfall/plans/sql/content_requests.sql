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
), req AS (
  SELECT msg_id, site, ts_us,
         string_agg('(' || CASE WHEN contains(type_name, '''') THEN '"' || type_name || '"' ELSE '''' || type_name || '''' END
                    || ', ' || slots || ')', ', ' ORDER BY position) AS body
  FROM slotted GROUP BY ALL
)
SELECT d.display_serial, make_timestamp((r.ts_us // 60000000) * 60000000) AS window_start, r.msg_id,
       '"' || d.display_serial || ';[' || r.body || ']"' AS request
FROM req r JOIN displays d ON d.site = r.site
