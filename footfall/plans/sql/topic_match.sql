SELECT DISTINCT msg_id, routing_key FROM messages
WHERE regexp_full_match(replace(routing_key, '/', '.'), 'campusnet\.[^.]*\.main-hall')
