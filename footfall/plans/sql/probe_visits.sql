WITH present AS (
  SELECT site, serial, w, mac, ls FROM (
    SELECT site, serial, (epoch_us(ts) // 60000000) * 60000000 AS w, mac, max(epoch_us(ts)) AS ls
    FROM probes GROUP BY ALL
  ) WHERE ls > w + 50000000
), owners AS (
  SELECT d.mac, arg_min_null(p.owner_id, p.person_id) AS owner_id, min(p.person_id) AS person_id
  FROM devices d JOIN persons p ON d.person_id = p.person_id GROUP BY d.mac
), places AS (
  SELECT serial, min(location_id) AS location_id FROM locations GROUP BY serial
)
SELECT site, serial, mac, make_timestamp(w + 60000000) AS created, location_id, owner_id AS user_id
FROM present JOIN owners USING (mac) JOIN places USING (serial) WHERE owner_id IS NOT NULL
