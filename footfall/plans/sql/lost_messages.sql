WITH log AS (
  SELECT DISTINCT msg_id, ts, string_split(replace(routing_key, '/', '.'), '.') AS w, try(decode(body)) AS text, exchange FROM messages
), sent AS (
  SELECT msg_id, w[-1] AS site, epoch_us(ts) // 60000000 AS minute, len(w) = 3 AS snapshot, text,
         list_filter(list_transform(string_split(string_split(text, ':')[1], ','), lambda x: trim(x)), lambda x: x <> '') AS history_macs,
         list_filter(list_transform(string_split(text, ','), lambda x: trim(x)), lambda x: x <> '') AS snapshot_macs
  FROM log
  WHERE w[1] = 'campusnet' AND w[-1] <> ''
    AND ((len(w) = 3 AND w[2] = 'coletor') OR (len(w) = 4 AND w[2] = 'historico' AND w[3] = 'coletor'))
), lists AS (
  SELECT *, CASE WHEN snapshot THEN snapshot_macs ELSE history_macs END AS macs,
         text IS NOT NULL AND (snapshot OR contains(text, ':')) AS usable
  FROM sent
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY site, minute, snapshot, usable, macs ORDER BY msg_id) AS k FROM lists
), alone AS (
  SELECT * FROM numbered a WHERE NOT usable OR NOT EXISTS (
    SELECT 1 FROM numbered b WHERE b.usable AND b.site = a.site AND b.minute = a.minute AND b.macs = a.macs AND b.k = a.k
      AND b.snapshot <> a.snapshot)
)
SELECT site, make_timestamp(minute * 60000000) AS minute_start, count(*) FILTER (snapshot) AS snapshots_only,
       count(*) FILTER (NOT snapshot) AS histories_only,
       CAST(coalesce(sum(len(macs)) FILTER (snapshot), 0) AS BIGINT) AS missing_visits,
       CAST(coalesce(sum(len(macs)) FILTER (NOT snapshot), 0) AS BIGINT) AS missing_audience
FROM alone GROUP BY site, minute
