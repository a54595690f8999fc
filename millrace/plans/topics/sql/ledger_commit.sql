WITH commits AS (
    SELECT 'archiver' AS consumer, topic, partition_no, max(offset_no) + 1 AS next_offset
    FROM {{both_logs}}
    GROUP BY ALL
)
SELECT
    consumer, topic, partition_no, coalesce(c.next_offset, l.next_offset) AS next_offset,
    CASE WHEN c.topic IS NULL THEN 'kept' WHEN l.topic IS NULL THEN 'inserted' ELSE 'updated' END
        AS effect
FROM offset_ledger l FULL JOIN commits c USING (consumer, topic, partition_no)
