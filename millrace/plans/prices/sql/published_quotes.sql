-- What a publish makes of each stored quote, without the body, whose spelling is free.
WITH places AS (
    SELECT name AS symbol, max(list_pos) AS place
    FROM code_lists
    WHERE list_name = 'symbol'
    GROUP BY ALL
), decided AS (
    SELECT *, isfinite(price) AND place IS NOT NULL AS sent
    FROM stock_prices LEFT JOIN places USING (symbol)
)
SELECT
    price_id, if(sent, 'published', 'refused') AS status, symbol AS msg_key,
    if(sent, place % 4, NULL) AS target_partition, if(sent, name, NULL) AS body_name,
    if(sent, price, NULL) AS body_price, if(sent, epoch_us(quoted_at) // 1000, NULL) AS body_ms
FROM decided
