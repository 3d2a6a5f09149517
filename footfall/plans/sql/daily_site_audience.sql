WITH present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), types AS (
  SELECT d.mac, arg_min(t.type_name, p.person_id) AS type_name
  FROM devices d JOIN persons p ON d.person_id = p.person_id JOIN person_types t ON p.type_id = t.type_id
  GROUP BY d.mac
), daily AS (
  SELECT DISTINCT site, CAST(make_timestamp(w) AS DATE) AS day, mac FROM present
), counts AS (
  SELECT site, day, coalesce(type_name, 'unknown') AS type_name, count(*) AS devices
  FROM daily LEFT JOIN types USING (mac) GROUP BY ALL
)
SELECT site, day, type_name, devices, devices / sum(devices) OVER (PARTITION BY site, day) AS share FROM counts
