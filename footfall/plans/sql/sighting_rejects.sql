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
  SELECT msg_id, text, CASE WHEN contains(text, ':') THEN string_split(text, ':')[2] END AS serial,
         list_filter(list_transform(string_split(string_split(text, ':')[1], ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS toks
  FROM kinds WHERE kind = 'history'
), whole AS (
  SELECT msg_id, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS mac, serial,
         CASE WHEN text IS NULL OR NOT contains(text, ':') THEN 'malformed' ELSE 'empty' END AS reason
  FROM hist WHERE text IS NULL OR NOT contains(text, ':') OR len(toks) = 0
), tokens AS (
  SELECT msg_id, serial, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS mac
  FROM hist WHERE text IS NOT NULL AND contains(text, ':') AND len(toks) > 0
)
SELECT * FROM whole
UNION ALL
SELECT t.msg_id, t.position, t.mac, t.serial,
       CASE WHEN o.owner_id IS NULL THEN 'unknown_device' ELSE 'unknown_sensor' END
FROM tokens t LEFT JOIN owners o ON t.mac = o.mac LEFT JOIN places p ON t.serial = p.serial
WHERE o.owner_id IS NULL OR p.location_id IS NULL
