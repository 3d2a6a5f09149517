WITH good AS (
  SELECT site, serial, epoch_us(ts) AS t, mac FROM probes WHERE epoch_us(ts) >= 978307200000000
), spans AS (
  SELECT site, serial, min(t) // 60000000 AS lo, max(t) // 60000000 AS hi FROM good GROUP BY ALL
), ticks AS (
  SELECT site, serial, (m + 1) * 60000000 AS tick FROM spans, LATERAL (SELECT unnest(range(lo, hi + 1)) AS m)
), seen AS (
  SELECT site, serial, (t // 60000000) * 60000000 AS w, mac, max(t) AS ls FROM good GROUP BY ALL
), counts AS (
  SELECT site, serial, w + 60000000 AS tick, count(*) AS devices FROM seen WHERE ls > w + 50000000 GROUP BY ALL
)
SELECT k.site, k.serial, make_timestamp(k.tick) AS tick, coalesce(c.devices, 0) AS devices
FROM ticks k LEFT JOIN counts c USING (site, serial, tick)
