WITH consumed AS (
    SELECT symbol, quoted_ms, price, count(*) AS copies
    FROM {{quotes}}
    WHERE offset_no < next_offset AND length(symbol) <= 5 AND length(name) <= 255
        AND price IS NOT NULL AND quoted_ms IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT symbol, epoch_us(quoted_at) // 1000 AS quoted_ms, price, count(*) AS copies
    FROM stock_prices
    WHERE epoch_us(quoted_at) // 1000 >= (SELECT min(quoted_ms) FROM consumed)
    GROUP BY ALL
)
SELECT
    symbol, quoted_ms, price, coalesce(c.copies, 0) AS consumed, coalesce(k.copies, 0) AS "stored",
    if(coalesce(k.copies, 0) < c.copies, 'missing', 'surplus') AS finding
FROM consumed c FULL JOIN kept k USING (symbol, quoted_ms, price)
WHERE c.copies IS DISTINCT FROM k.copies
