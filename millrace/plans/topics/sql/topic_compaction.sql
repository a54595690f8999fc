SELECT partition_no, msg_key, offset_no, record_ts, msg_body
FROM topic_log
WHERE topic = 'product-prices' AND msg_key IS NOT NULL
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY partition_no, msg_key)
    AND msg_body IS NOT NULL
