WITH types AS (
  SELECT d.mac, arg_min(t.type_name, p.person_id) AS type_name
  FROM devices d JOIN persons p ON d.person_id = p.person_id JOIN person_types t ON p.type_id = t.type_id
  GROUP BY d.mac
), present AS (
  SELECT site, serial, w, mac FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), counts AS (
  SELECT site, w, coalesce(type_name, 'unknown') AS type_name, count(*) AS n
  FROM present LEFT JOIN types USING (mac) GROUP BY ALL
), totals AS (
  SELECT *, sum(n) OVER (PARTITION BY site, w) AS total, hour(make_timestamp(w)) AS hour FROM counts
), slotted AS (
  SELECT *, (200 * n + total) // (20 * total)
       - CASE WHEN 200 * n IN (59 * total, 99 * total, 119 * total, 139 * total, 199 * total) THEN 1 ELSE 0 END AS slots
  FROM totals
), windows AS (
  SELECT site, hour, count(DISTINCT w) AS windows FROM slotted GROUP BY ALL
)
SELECT s.site, CAST(s.hour AS INTEGER) AS hour, s.type_name, any_value(w.windows) AS windows,
       CAST(sum(s.n) AS BIGINT) AS sightings, sum(s.n / s.total) / any_value(w.windows) AS mean_share,
       sum(s.slots) / any_value(w.windows) AS mean_slots
FROM slotted s JOIN windows w USING (site, hour) GROUP BY s.site, s.hour, s.type_name
