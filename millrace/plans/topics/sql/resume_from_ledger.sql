SELECT topic, partition_no, offset_no, record_ts, msg_key, coalesce(next_offset, 0) AS start_offset
FROM temperature_log
LEFT JOIN (FROM offset_ledger WHERE consumer = 'archiver') USING (topic, partition_no)
WHERE offset_no >= start_offset
