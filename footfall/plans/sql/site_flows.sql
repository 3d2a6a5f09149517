WITH d AS (
  SELECT DISTINCT seq, site, serial, mac, epoch_us(ts) AS t FROM probes WHERE epoch_us(ts) >= 978307200000000
), g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY site, mac ORDER BY t, seq) <= 300000000 THEN 0 ELSE 1 END AS new
  FROM d
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY site, mac ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g
), sessions AS (
  SELECT site, mac, min(t) AS t FROM s GROUP BY site, mac, sid
), steps AS (
  SELECT mac, site, t // 86400000000 AS d, lead(site) OVER w AS to_site, lead(t) OVER w // 86400000000 AS to_d
  FROM sessions WINDOW w AS (PARTITION BY mac ORDER BY t, site)
)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, site AS from_site, to_site, count(*) AS moves,
       count(DISTINCT mac) AS devices
FROM steps WHERE site <> to_site AND d = to_d GROUP BY ALL
