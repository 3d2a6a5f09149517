WITH ingest AS (
  SELECT msg_id, epoch_us(ts) AS ts_us, exchange, topic, string_split(topic, '.') AS words, text FROM (
    SELECT DISTINCT msg_id, ts, exchange, replace(routing_key, '/', '.') AS topic, try(decode(body)) AS text
    FROM messages)
), kinds AS (
  SELECT *, CASE
      WHEN len(words) = 3 AND words[1] = 'campusnet' AND words[2] = 'coletor' AND words[3] <> '' THEN 'snapshot'
      WHEN len(words) = 4 AND words[1] = 'campusnet' AND words[2] = 'historico' AND words[3] = 'coletor'
           AND words[4] <> '' THEN 'history'
      WHEN len(words) = 3 AND words[1] = 'campusnet' AND words[2] = 'frequencia' AND words[3] <> '' THEN 'counts'
      ELSE 'other' END AS kind
  FROM ingest
), types AS (
  SELECT d.mac, arg_min(t.type_name, p.person_id) AS type_name
  FROM devices d JOIN persons p ON d.person_id = p.person_id JOIN person_types t ON p.type_id = t.type_id
  GROUP BY d.mac
), snaps AS (
  SELECT msg_id, words[3] AS site, ts_us,
         list_filter(list_transform(string_split(text, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS toks
  FROM kinds WHERE kind = 'snapshot' AND text IS NOT NULL
), tokens AS (
  SELECT site, (ts_us // 60000000) * 60000000 AS w, unnest(toks) AS mac FROM snaps
)
SELECT site, make_timestamp(w) AS window_start, coalesce(type_name, 'unknown') AS type_name, count(*) AS n
FROM tokens LEFT JOIN types USING (mac) GROUP BY ALL
