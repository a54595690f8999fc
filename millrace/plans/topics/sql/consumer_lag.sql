SELECT
    consumer, topic, partition_no, max(offset_no) + 1 AS end_offset,
    count(*) FILTER (offset_no >= coalesce(next_offset, 0)) AS pending,
    min(record_ts) FILTER (offset_no >= coalesce(next_offset, 0)) AS oldest_pending_ts,
    coalesce(next_offset > end_offset, false) AS past_end
FROM offset_ledger LEFT JOIN {{both_logs}} USING (topic, partition_no)
GROUP BY consumer, topic, partition_no, next_offset
