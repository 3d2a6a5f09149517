SELECT DISTINCT msg_id, routing_key, starts_with(hex(body), hex('ef'::BLOB)) AS flagged FROM messages
