WITH types AS (
  SELECT d.mac, arg_min(t.type_name, p.person_id) AS type_name
  FROM devices d JOIN persons p ON d.person_id = p.person_id JOIN person_types t ON p.type_id = t.type_id
  GROUP BY d.mac
), owners AS (
  SELECT d.mac, arg_min_null(p.owner_id, p.person_id) AS owner_id, min(p.person_id) AS person_id
  FROM devices d JOIN persons p ON d.person_id = p.person_id GROUP BY d.mac
), places AS (
  SELECT serial, min(location_id) AS location_id FROM locations GROUP BY serial
)
SELECT o.mac, o.person_id, o.owner_id, t.type_name FROM owners o LEFT JOIN types t USING (mac)
