WITH sent AS (
  SELECT DISTINCT upload_id, serial, epoch_us(arrived) AS arrived, first_seq, last_seq FROM uploads
), offsets AS (
  SELECT u.serial, u.upload_id, max(epoch_us(p.ts)) AS newest, any_value(arrived) - max(epoch_us(p.ts)) AS offset_us
  FROM sent u JOIN probes p ON p.serial = u.serial AND p.seq BETWEEN u.first_seq AND u.last_seq
  WHERE epoch_us(p.ts) >= 978307200000000
  GROUP BY u.serial, u.upload_id
), days AS (
  SELECT serial, CAST(make_timestamp(newest) AS DATE) AS day, count(*) AS uploads,
         CAST(quantile_disc(offset_us, 0.5) AS BIGINT) AS offset_us
  FROM offsets GROUP BY ALL
)
SELECT *, offset_us - lag(offset_us) OVER (PARTITION BY serial ORDER BY day) AS drift_us FROM days
