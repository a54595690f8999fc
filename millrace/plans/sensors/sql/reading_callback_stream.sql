SELECT
    partition_no, count(body) AS delivered, count(*) - count(body) AS failed,
    max(offset_no) + 1 AS next_offset
FROM {{temperature_members}}
WHERE topic = 'temperature'
GROUP BY ALL
