WITH d AS (
  SELECT DISTINCT site, serial, seq, CASE WHEN epoch_us(ts) >= 978307200000000 THEN epoch_us(ts) END AS t
  FROM probes
), r AS (
  SELECT *, max(t) OVER (PARTITION BY site, serial ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
)
SELECT site, serial, count(*) AS probes,
       count(*) FILTER (WHERE t IS NOT NULL AND prev - t > 60000000) AS late_probes,
       count(*) FILTER (WHERE t IS NULL) AS clockless_probes,
       CAST(coalesce(max((prev - t) // 1000000) FILTER (WHERE t IS NOT NULL AND prev - t > 60000000), 0) AS BIGINT) AS max_late_s
FROM r GROUP BY site, serial
