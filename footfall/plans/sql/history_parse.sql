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
)
SELECT msg_id, words[4] AS site, make_timestamp(ts_us) AS ts,
       list_filter(list_transform(string_split(string_split(text, ':')[1], ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS macs,
       CASE WHEN contains(text, ':') THEN string_split(text, ':')[2] END AS serial,
       CASE WHEN NOT contains(text, ':') THEN 'malformed'
            WHEN len(list_filter(list_transform(string_split(string_split(text, ':')[1], ','), lambda x: trim(x, ' ')), lambda x: x <> '')) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM kinds WHERE kind = 'history' AND text IS NOT NULL
