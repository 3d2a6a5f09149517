WITH good AS (
  SELECT site, serial, epoch_us(ts) AS t, seq, mac FROM probes WHERE epoch_us(ts) >= 978307200000000
), spans AS (
  SELECT site, serial, min(t) // 60000000 AS lo, max(t) // 60000000 AS hi FROM good GROUP BY ALL
), ticks AS (
  SELECT site, serial, (m + 1) * 60000000 AS tick FROM spans, LATERAL (SELECT unnest(range(lo, hi + 1)) AS m)
), stamps AS (
  SELECT DISTINCT site, serial, t FROM good
), anchored AS (
  SELECT k.site, k.serial, k.tick, s.t AS anchor
  FROM ticks k ASOF JOIN stamps s ON k.site = s.site AND k.serial = s.serial AND k.tick > s.t
)
SELECT DISTINCT a.site, a.serial, make_timestamp(a.tick) AS tick, g.mac, make_timestamp(a.anchor) AS anchor
FROM anchored a JOIN good g ON g.site = a.site AND g.serial = a.serial
  AND g.t > a.anchor - 10000000 AND g.t <= a.anchor
