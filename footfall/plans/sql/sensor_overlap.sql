WITH heard AS (
  SELECT site, serial, mac, epoch_us(ts) // 60000000 AS minute, max(epoch_us(ts)) % 60000000 > 50000000 AS present
  FROM probes WHERE epoch_us(ts) >= 978307200000000 GROUP BY ALL
), sensors AS (
  SELECT site, serial, count(*) AS n FROM heard GROUP BY ALL
), shared AS (
  SELECT a.site, a.serial AS serial_a, b.serial AS serial_b, count(*) AS shared, count(DISTINCT mac) AS devices,
         count(*) FILTER (a.present AND b.present) AS counted_twice
  FROM heard a JOIN heard b USING (site, mac, minute) WHERE a.serial < b.serial GROUP BY ALL
)
SELECT a.site, a.serial AS serial_a, b.serial AS serial_b, a.n AS hearings_a, b.n AS hearings_b,
       coalesce(shared, 0) AS shared, coalesce(devices, 0) AS devices, coalesce(counted_twice, 0) AS counted_twice
FROM sensors a JOIN sensors b ON a.site = b.site AND a.serial < b.serial
LEFT JOIN shared s ON s.site = a.site AND s.serial_a = a.serial AND s.serial_b = b.serial
