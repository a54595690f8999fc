-- The rows that a load appends, without the ids that it is free to choose.
SELECT
    partition_no, offset_no, symbol, name, price,
    epoch_ms(quoted_ms) AT TIME ZONE 'UTC' AS quoted_at, ledger_offset
FROM (
    SELECT *, max(offset_no) OVER (PARTITION BY partition_no) + 1 AS ledger_offset FROM {{quotes}}
)
WHERE offset_no >= coalesce(next_offset, 0)
    AND length(symbol) <= 5 AND length(name) <= 255 AND price IS NOT NULL
    AND quoted_ms BETWEEN -62135596800000 AND 253402300799999
