WITH present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), daily AS (
  SELECT DISTINCT site, mac, CAST(make_timestamp(w) AS DATE) AS day FROM present
)
SELECT d.site, d.day, count(*) AS devices,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM daily e WHERE e.site = d.site AND e.mac = d.mac AND e.day < d.day)) AS returning,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM daily e WHERE e.site = d.site AND e.mac = d.mac AND e.day < d.day)) AS new_devices
FROM daily d GROUP BY d.site, d.day
