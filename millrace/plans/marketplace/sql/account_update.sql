WITH last_accepted AS (
    SELECT r.*, a.created, count(*) OVER (PARTITION BY account_id) AS updates
    FROM {{account_requests}} r JOIN accounts a USING (account_id, username)
    WHERE verb = 'update' AND valid
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT
    account_id, username, first_name, last_name, age, phone, user_role, active, created,
    received_at AS modified, updates
FROM last_accepted
UNION ALL
SELECT
    account_id, username, first_name, last_name, age, phone, user_role, active, created, modified, 0
FROM accounts ANTI JOIN last_accepted USING (account_id)
