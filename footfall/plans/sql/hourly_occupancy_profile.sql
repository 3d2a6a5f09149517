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
), occ AS (
  SELECT k.site, k.tick - 60000000 AS w,
         (SELECT count(DISTINCT p.mac) FROM present p WHERE p.site = k.site AND p.w + 60000000 = k.tick) AS devices
  FROM ticks k GROUP BY k.site, k.tick
), days AS (
  SELECT site, count(DISTINCT CAST(make_timestamp(w) AS DATE)) AS days FROM occ GROUP BY site
)
SELECT o.site, CAST(hour(make_timestamp(o.w)) AS INTEGER) AS hour, max(o.devices) AS peak_devices,
       sum(o.devices) / (60 * any_value(d.days)) AS mean_devices
FROM occ o JOIN days d USING (site) GROUP BY ALL
