WITH chosen AS (
  SELECT display_serial, make_timestamp(epoch_us(window_start)) AS window_start, min(body) AS body FROM responses GROUP BY ALL
), arrays AS (
  SELECT *, coalesce(try(json_type(body)) = 'ARRAY', false) AS is_array FROM chosen
), elems AS (
  SELECT display_serial, window_start, generate_subscripts(e, 1) AS idx, unnest(e) AS elem
  FROM (SELECT *, json_extract(body, '$[*]') AS e FROM arrays WHERE is_array)
), items AS (
  SELECT display_serial, window_start,
         CAST(row_number() OVER (PARTITION BY display_serial, window_start ORDER BY idx) AS INTEGER) AS position,
         elem ->> '$.image' AS image
  FROM elems WHERE json_type(elem) = 'OBJECT' AND json_type(elem, '$.image') = 'VARCHAR'
)
SELECT display_serial, window_start, position, image, CASE WHEN position < 10 THEN '00' || position WHEN position < 100 THEN '0' || position ELSE '0' || position END || '.png' AS file_name FROM items
