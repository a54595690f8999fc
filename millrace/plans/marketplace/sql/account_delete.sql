WITH sellers AS (SELECT seller_id AS account_id, count(*) AS listed FROM offers GROUP BY ALL)
SELECT
    request_id, account_id,
    CASE
        WHEN a.username IS NULL THEN 'not_found'
        WHEN listed > 0 THEN 'blocked'
        WHEN row_number() OVER (PARTITION BY account_id ORDER BY received_at, request_id) = 1
            THEN 'deleted'
        ELSE 'not_found'
    END AS outcome,
    if(outcome = 'deleted', a.username, NULL) AS username,
    if(outcome = 'blocked', listed, 0) AS blocking_offers
FROM {{account_requests}}
LEFT JOIN accounts a USING (account_id)
LEFT JOIN sellers USING (account_id)
WHERE verb = 'delete'
