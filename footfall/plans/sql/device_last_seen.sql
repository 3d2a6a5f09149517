SELECT site, serial, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start, mac,
       make_timestamp(max(epoch_us(ts))) AS last_seen, count(DISTINCT seq) AS probes
FROM probes
GROUP BY site, serial, (epoch_us(ts) // 60000000) * 60000000, mac
