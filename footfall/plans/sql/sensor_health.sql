WITH fr AS (
  SELECT DISTINCT seq, site, serial, ts, hex(packet) AS hx, octet_length(packet) AS size FROM frames
), fh AS (
  SELECT *, CASE WHEN size >= 4 THEN ('0x' || substring(hx, 5, 2))::INTEGER + 256 * ('0x' || substring(hx, 7, 2))::INTEGER END AS h FROM fr
), fb AS (
  SELECT *, CASE WHEN size >= 4 AND size >= h + 24 THEN ('0x' || substring(hx, 2 * h + 1, 2))::INTEGER END AS b1,
         size - (h + 24) AS after FROM fh
), ft AS (
  SELECT *, (b1 >> 2) & 3 = 0 AND (b1 >> 4) & 15 = 4 AS probe,
         CASE WHEN after >= 2 THEN ('0x' || substring(hx, 2 * (h + 26) - 1, 2))::INTEGER END AS elen FROM fb
), fj AS (
  SELECT *, (b1 IS NULL) OR (probe AND (after = 1 OR (after >= 2 AND after - 2 < elen))) AS damaged FROM ft
), fagg AS (
  SELECT site, serial, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS frames,
         count(*) FILTER (WHERE NOT damaged AND probe) AS probe_frames, count(*) FILTER (WHERE damaged) AS damaged_frames
  FROM fj GROUP BY ALL
), pagg AS (
  SELECT site, serial, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS probes,
         count(DISTINCT mac) AS devices, count(DISTINCT epoch_us(ts) // 60000000) AS active_minutes
  FROM (SELECT DISTINCT seq, site, serial, ts, mac FROM probes) GROUP BY ALL
)
SELECT coalesce(f.site, p.site) AS site, coalesce(f.serial, p.serial) AS serial, coalesce(f.day, p.day) AS day,
       coalesce(frames, 0) AS frames, coalesce(probe_frames, 0) AS probe_frames,
       coalesce(damaged_frames, 0) AS damaged_frames, coalesce(probes, 0) AS probes,
       coalesce(devices, 0) AS devices, coalesce(active_minutes, 0) AS active_minutes,
       EXISTS (SELECT 1 FROM locations l WHERE l.serial = coalesce(f.serial, p.serial)) AS registered
FROM fagg f FULL JOIN pagg p ON f.site = p.site AND f.serial = p.serial AND f.day = p.day
