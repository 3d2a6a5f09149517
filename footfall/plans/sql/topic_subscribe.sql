WITH msgs AS (SELECT DISTINCT msg_id, replace(routing_key, '/', '.') AS topic FROM messages),
b AS (
  SELECT DISTINCT queue, binding_key,
         '^' || replace(replace(replace(replace('.' || binding_key, '.', '\.'), '\.*', '\.[^.]*'), '\.#', '(\.[^.]*)*'), '-', '\-') || '$' AS rx
  FROM bindings
)
SELECT queue, msg_id, CAST(count(*) AS INTEGER) AS matched
FROM msgs, b WHERE regexp_matches('.' || topic, rx)
GROUP BY queue, msg_id
