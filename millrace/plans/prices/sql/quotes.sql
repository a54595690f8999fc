-- The records of the quote topic, with their members and the loader's place in their partition.
SELECT
    partition_no, offset_no, record_ts, next_offset,
    body ->> 'symbol' AS symbol,
    body ->> 'name' AS name,
    try_cast((body -> 'price')::VARCHAR AS DOUBLE) AS price,
    if(json_type(body, 'timestamp') LIKE '%BIGINT', try_cast(body ->> 'timestamp' AS BIGINT), NULL)
        AS quoted_ms
FROM {{topic_bodies}}
LEFT JOIN (FROM offset_ledger WHERE consumer = 'prices-to-db') USING (topic, partition_no)
WHERE topic = 'prices'
