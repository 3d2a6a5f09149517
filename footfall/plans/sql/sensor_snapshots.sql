WITH seen AS (
  SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
  FROM probes GROUP BY ALL
), snaps AS (
  SELECT site, serial, w + 60000000 AS t,
         coalesce(string_agg(DISTINCT mac, ', ' ORDER BY mac) FILTER (WHERE ls > w + 50000000), '') AS body
  FROM seen GROUP BY site, serial, w
)
SELECT site, serial, make_timestamp(t) AS ts, 'campusnet.coletor.' || site AS routing_key, body FROM snaps
UNION ALL
SELECT site, serial, make_timestamp(t), 'campusnet.historico.coletor.' || site, body || ':' || serial FROM snaps
