WITH present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), types AS (
  SELECT d.mac, arg_min(t.type_name, p.person_id) AS type_name
  FROM devices d JOIN persons p ON d.person_id = p.person_id JOIN person_types t ON p.type_id = t.type_id
  GROUP BY d.mac
)
SELECT site, CAST(make_timestamp(w) AS DATE) AS day, count(*) AS present,
       count(*) FILTER (WHERE t.mac IS NULL) AS unregistered,
       count(*) FILTER (WHERE t.mac IS NULL) / count(*) AS share
FROM present LEFT JOIN types t USING (mac) GROUP BY ALL
