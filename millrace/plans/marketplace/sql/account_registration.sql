WITH decided AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY valid, username ORDER BY received_at, request_id) AS claim,
        CASE
            WHEN NOT valid THEN 'invalid'
            WHEN claim > 1 OR username IN (SELECT username FROM accounts) THEN 'taken'
            ELSE 'created'
        END AS outcome
    FROM {{account_requests}}
    WHERE verb = 'create' AND batch_id IS NULL
)
SELECT
    request_id, username, outcome,
    CASE WHEN outcome = 'created' THEN
        (SELECT coalesce(max(account_id), 0) FROM accounts)
        + row_number() OVER (PARTITION BY outcome ORDER BY received_at, request_id)
    END AS account_id
FROM decided
