WITH raw AS (
  SELECT DISTINCT seq, serial, site, ts, hex(packet) AS hx, octet_length(packet) AS size FROM frames
), hdr AS (
  SELECT *, CASE WHEN size >= 4 THEN ('0x' || substring(hx, 5, 2))::INTEGER + 256 * ('0x' || substring(hx, 7, 2))::INTEGER END AS h
  FROM raw
), fc AS (
  SELECT *, CASE WHEN size >= 4 AND size >= h + 24 THEN ('0x' || substring(hx, 2 * h + 1, 2))::INTEGER END AS b1,
         size - (h + 24) AS after
  FROM hdr
), typed AS (
  SELECT *, (b1 >> 2) & 3 AS ft, (b1 >> 4) & 15 AS fs,
         CASE WHEN after >= 2 THEN ('0x' || substring(hx, 2 * (h + 26) - 1, 2))::INTEGER END AS elen
  FROM fc
), classified AS (
  SELECT *, (b1 IS NULL) OR (ft = 0 AND fs = 4 AND (after = 1 OR (after >= 2 AND after - 2 < elen))) AS damaged
  FROM typed
)
SELECT seq, serial, site, make_timestamp(epoch_us(ts)) AS ts, CASE WHEN NOT damaged THEN ft END::INTEGER AS frame_type,
       CASE WHEN NOT damaged THEN fs END::INTEGER AS frame_subtype, damaged
FROM classified
