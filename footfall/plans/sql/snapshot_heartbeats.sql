WITH good AS (
  SELECT site, serial, epoch_us(ts) AS t, mac FROM probes WHERE epoch_us(ts) >= 978307200000000
), spans AS (
  SELECT site, serial, min(t) // 60000000 AS lo, max(t) // 60000000 AS hi FROM good GROUP BY ALL
), ticks AS (
  SELECT site, serial, (m + 1) * 60000000 AS tick FROM spans, LATERAL (SELECT unnest(range(lo, hi + 1)) AS m)
), seen AS (
  SELECT site, serial, (t // 60000000) * 60000000 AS w, mac, max(t) AS ls FROM good GROUP BY ALL
), sets AS (
  SELECT site, serial, w + 60000000 AS tick, string_agg(mac, ', ' ORDER BY mac) AS body
  FROM seen WHERE ls > w + 50000000 GROUP BY ALL
), snaps AS (
  SELECT k.site, k.serial, k.tick, coalesce(s.body, '') AS body FROM ticks k LEFT JOIN sets s USING (site, serial, tick)
)
SELECT site, serial, make_timestamp(tick) AS ts, 'campusnet.coletor.' || site AS routing_key, body FROM snaps
UNION ALL
SELECT site, serial, make_timestamp(tick), 'campusnet.historico.coletor.' || site, body || ':' || serial FROM snaps
