SELECT 'devices' AS table_name, 'null_person' AS issue, count(*) FILTER (WHERE person_id IS NULL) AS defects FROM devices
UNION ALL SELECT 'devices', 'dangling_person', count(*) FROM devices d
  WHERE d.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_id = d.person_id)
UNION ALL SELECT 'devices', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT mac, person_id FROM devices)) FROM devices
UNION ALL SELECT 'devices', 'mac_multi_person', count(*) FROM (
  SELECT mac FROM devices WHERE person_id IS NOT NULL GROUP BY mac HAVING count(DISTINCT person_id) >= 2)
UNION ALL SELECT 'devices', 'mac_not_canonical', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(mac, '[0-9a-f]{12}'), false)) FROM devices
UNION ALL SELECT 'persons', 'null_type', count(*) FILTER (WHERE type_id IS NULL) FROM persons
UNION ALL SELECT 'persons', 'dangling_type', count(*) FROM persons p
  WHERE p.type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM person_types t WHERE t.type_id = p.type_id)
UNION ALL SELECT 'persons', 'null_owner', count(*) FILTER (WHERE owner_id IS NULL) FROM persons
UNION ALL SELECT 'locations', 'serial_multi_location', count(*) FROM (SELECT serial FROM locations GROUP BY serial HAVING count(*) >= 2)
UNION ALL SELECT 'locations', 'serial_not_canonical', count(*) FILTER (WHERE NOT regexp_full_match(serial, '[0-9a-f]{8}')) FROM locations
UNION ALL SELECT 'person_types', 'unused_type', count(*) FROM person_types t
  WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.type_id = t.type_id)
