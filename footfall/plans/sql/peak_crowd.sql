WITH d AS (
  SELECT DISTINCT seq, site, serial, mac, epoch_us(ts) AS t FROM probes WHERE epoch_us(ts) >= 978307200000000
), g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY site, mac ORDER BY t, seq) <= 300000000 THEN 0 ELSE 1 END AS new
  FROM d
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY site, mac ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g
), sessions AS (
  SELECT site, min(t) AS a, max(t) AS b FROM s GROUP BY site, mac, sid
), instants AS (
  SELECT site, a AS t FROM sessions
  UNION
  SELECT site, unnest(range(a // 86400000000 + 1, b // 86400000000 + 1)) * 86400000000 FROM sessions
), crowds AS (
  SELECT i.site, i.t, count(*) AS n FROM instants i JOIN sessions s ON s.site = i.site AND i.t BETWEEN s.a AND s.b GROUP BY ALL
)
SELECT site, CAST(make_timestamp(t) AS DATE) AS day, n AS peak, make_timestamp(t) AS peak_at FROM crowds
QUALIFY row_number() OVER (PARTITION BY site, t // 86400000000 ORDER BY n DESC, t) = 1
