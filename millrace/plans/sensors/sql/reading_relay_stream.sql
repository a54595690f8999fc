SELECT partition_no, offset_no, reading_id AS new_key, msg_body
FROM {{temperature_members}}
WHERE topic = 'temperature' AND body IS NOT NULL
