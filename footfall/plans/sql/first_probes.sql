WITH d AS (SELECT DISTINCT seq, serial, site, ts, mac, ssid FROM probes)
SELECT site, serial, CAST(rank AS INTEGER) AS rank, seq, make_timestamp(epoch_us(ts)) AS ts, mac, ssid FROM (
  SELECT *, row_number() OVER (PARTITION BY site, serial ORDER BY ts, seq) AS rank FROM d
) WHERE rank <= 10
