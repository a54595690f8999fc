SELECT
    symbol, quoted_ms - (quoted_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms,
    count(*) AS quotes,
    first(price ORDER BY quoted_ms, partition_no, offset_no) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY quoted_ms, partition_no, offset_no) AS close_price
FROM {{quotes}}
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quoted_ms IS NOT NULL
GROUP BY ALL
