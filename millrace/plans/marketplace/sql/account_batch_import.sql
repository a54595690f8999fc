WITH decided AS (
    SELECT
        *,
        list_sort(list_distinct(market_roles)) AS named_roles,
        row_number() OVER (PARTITION BY username ORDER BY received_at, request_id) AS claim,
        CASE
            WHEN username IS NULL OR password IS NULL
                OR length(username) NOT BETWEEN 3 AND 50 OR length(password) NOT BETWEEN 4 AND 20
                OR length(first_name) NOT BETWEEN 2 AND 20 OR length(last_name) NOT BETWEEN 2 AND 20
                THEN 'invalid'
            WHEN claim > 1 OR username IN (SELECT username FROM accounts) THEN 'taken'
        END AS fault
    FROM {{account_requests}}
    WHERE verb = 'create' AND batch_id IS NOT NULL
)
SELECT
    request_id, batch_id, username, fault,
    count(fault) OVER (PARTITION BY batch_id) = 0 AS "stored",
    if("stored", if(len(named_roles) > 0, named_roles, ['SELLER']), NULL) AS roles,
    if("stored", received_at, NULL) AS created
FROM decided
