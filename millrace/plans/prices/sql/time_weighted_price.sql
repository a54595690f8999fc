WITH gaps AS (
    SELECT
        *,
        epoch_us(quoted_at) // 1000 AS t,
        coalesce(t - lag(t) OVER (PARTITION BY symbol ORDER BY t, price_id), 0) AS gap
    FROM stock_prices
    WHERE isfinite(price)
)
SELECT
    price_id, symbol, sum(price * gap) OVER history AS total,
    total / nullif(t - min(t) OVER history, 0) AS weighted_mean
FROM gaps
WINDOW history AS (PARTITION BY symbol ORDER BY t, price_id)
