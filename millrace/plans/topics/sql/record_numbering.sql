SELECT
    topic, partition_no, offset_no,
    row_number() OVER (ORDER BY record_ts, topic, partition_no, offset_no) AS record_id
FROM temperature_log
