SELECT serial, min(location_id) AS location_id, count(*) AS registrations FROM locations GROUP BY serial
