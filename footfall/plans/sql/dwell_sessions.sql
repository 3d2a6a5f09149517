WITH d AS (
  SELECT DISTINCT seq, site, serial, mac, epoch_us(ts) AS t FROM probes WHERE epoch_us(ts) >= 978307200000000
), g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY site, mac ORDER BY t, seq) <= 300000000 THEN 0 ELSE 1 END AS new
  FROM d
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY site, mac ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT site, mac, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       count(*) AS probes, count(DISTINCT serial) AS sensors
FROM s GROUP BY site, mac, sid
