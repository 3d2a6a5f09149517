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
), owners AS (
  SELECT d.mac, arg_min_null(p.owner_id, p.person_id) AS owner_id, min(p.person_id) AS person_id
  FROM devices d JOIN persons p ON d.person_id = p.person_id GROUP BY d.mac
), places AS (
  SELECT serial, min(location_id) AS location_id FROM locations GROUP BY serial
), hist AS (
  SELECT msg_id, ts_us, string_split(text, ':')[2] AS serial,
         list_filter(list_transform(string_split(string_split(text, ':')[1], ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS toks
  FROM kinds WHERE kind = 'history' AND text IS NOT NULL AND contains(text, ':')
), tokens AS (
  SELECT msg_id, ts_us, serial, unnest(toks) AS mac FROM hist
), v AS (
  SELECT (ts_us // 1000000) * 1000000 AS created, location_id, owner_id AS user_id
  FROM tokens JOIN owners USING (mac) JOIN places USING (serial) WHERE owner_id IS NOT NULL
)
SELECT location_id, CAST(make_timestamp(created) AS DATE) AS day, count(*) AS visits,
       count(DISTINCT user_id) AS visitors, make_timestamp(min(created)) AS first_visit,
       make_timestamp(max(created)) AS last_visit
FROM v GROUP BY location_id, CAST(make_timestamp(created) AS DATE)
