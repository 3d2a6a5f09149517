WITH present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
)
SELECT site, serial, make_timestamp(w) AS window_start, mac, make_timestamp(ls) AS last_seen FROM present
