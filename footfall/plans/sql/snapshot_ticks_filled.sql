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
), present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), sets AS (
  SELECT site, serial, w + 60000000 AS tick, list_sort(list_distinct(list(mac))) AS macs FROM present GROUP BY ALL
)
SELECT k.site, k.serial, make_timestamp(k.tick) AS tick, coalesce(s.macs, []) AS macs,
       CAST(len(coalesce(s.macs, [])) AS INTEGER) AS n
FROM ticks k LEFT JOIN sets s USING (site, serial, tick)
