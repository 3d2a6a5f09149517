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
), flagged AS (
  SELECT msg_id, kind, words[len(words)] AS site, CASE
      WHEN text IS NULL THEN 'bad_utf8'
      WHEN kind = 'history' AND NOT contains(text, ':') THEN 'malformed'
      WHEN kind = 'history' AND len(list_filter(list_transform(string_split(string_split(text, ':')[1], ','),
                                lambda x: trim(x, ' ')), lambda x: x <> '')) = 0 THEN 'empty'
      WHEN kind = 'counts' AND NOT regexp_full_match(text,
           '\[((\(u?(''[^'']*''|\"[^\"]*\"), [0-9]+\))(, (\(u?(''[^'']*''|\"[^\"]*\"), [0-9]+\)))*)?\]') THEN 'unparsed'
    END AS reason
  FROM kinds WHERE kind <> 'other'
)
SELECT * FROM flagged WHERE reason IS NOT NULL
