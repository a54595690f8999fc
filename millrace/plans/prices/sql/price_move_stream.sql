WITH days AS (
    SELECT
        symbol, epoch_ms(quoted_ms)::DATE AS quote_day,
        list(price ORDER BY record_ts, partition_no, offset_no) AS prices
    FROM {{quotes}}
    WHERE symbol IS NOT NULL AND price IS NOT NULL
        AND quoted_ms BETWEEN -62135596800000 AND 253402300799999
    GROUP BY ALL
)
FROM {{moves_of_days}}
