SELECT
    price_id,
    printf(
        '| %10d | %s | %s | %10s | %s |',
        price_id,
        lpad(symbol, 5, ' '),
        lpad(name, 20, ' '),
        price::VARCHAR::DECIMAL(38, 2)::VARCHAR,
        strftime(quoted_at AT TIME ZONE 'UTC', '%d.%m.%y %H:%M:%S')
    ) AS line
FROM stock_prices
WHERE isfinite(price)
