WITH days AS (
    SELECT
        symbol, (quoted_at AT TIME ZONE 'UTC')::DATE AS quote_day,
        list(price ORDER BY quoted_at, price_id) AS prices
    FROM stock_prices
    WHERE isfinite(price)
    GROUP BY ALL
)
FROM {{moves_of_days}}
