SELECT offset_no, record_ts, msg_key, msg_body, sensor_id, value
FROM {{temperature_members}}
WHERE topic = 'temperature' AND partition_no = 0
