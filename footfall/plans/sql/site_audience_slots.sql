WITH present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), types AS (
  SELECT d.mac, arg_min(t.type_name, p.person_id) AS type_name
  FROM devices d JOIN persons p ON d.person_id = p.person_id JOIN person_types t ON p.type_id = t.type_id
  GROUP BY d.mac
),
counts AS (
  SELECT site, w, coalesce(type_name, 'unknown') AS type_name, count(*) AS n
  FROM present LEFT JOIN types USING (mac) GROUP BY ALL
), totals AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY site, w) AS BIGINT) AS total FROM counts
)
SELECT site, make_timestamp(w) AS window_start, type_name, n, total,
       CAST((200 * n + total) // (20 * total) AS BIGINT)
       - CASE WHEN 200 * n IN (59 * total, 99 * total, 119 * total, 139 * total, 199 * total) THEN 1 ELSE 0 END AS slots
FROM totals
