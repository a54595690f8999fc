SELECT partition_no, offset_no, record_ts, msg_key, msg_body
FROM topic_log
WHERE topic = 'sentences'
