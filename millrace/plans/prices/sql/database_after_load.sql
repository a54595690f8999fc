-- The price table and the ledger after a load, without the ids that the database assigns.
WITH moved AS (
    SELECT
        'prices-to-db' AS consumer, 'prices' AS topic, partition_no,
        max(offset_no) + 1 AS next_offset
    FROM {{quotes}}
    WHERE offset_no >= coalesce(next_offset, 0)
    GROUP BY partition_no
)
SELECT 'prices' AS table_name, symbol, name, price, quoted_at
FROM {{loaded_quotes}}
WHERE isfinite(price)
UNION ALL BY NAME
SELECT 'ledger' AS table_name, * FROM moved
UNION ALL BY NAME
SELECT 'ledger' AS table_name, *
FROM offset_ledger ANTI JOIN moved USING (consumer, topic, partition_no)
