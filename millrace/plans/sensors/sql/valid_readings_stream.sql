SELECT topic AS source_topic, partition_no, offset_no, msg_key, msg_body
FROM {{temperature_members}}
WHERE topic IN ('temperature', 'external-temperature') AND value > -15 AND value < 60
