SELECT DISTINCT seq, serial, site, make_timestamp(epoch_us(ts)) AS ts, mac, ssid, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
FROM probes WHERE epoch_us(ts) >= 978307200000000
