SELECT
    request_id,
    CASE
        WHEN r.account_id IS NOT NULL THEN 'id'
        WHEN r.username IS NOT NULL THEN 'username'
        ELSE 'nothing'
    END AS searched_by,
    a.account_id IS NOT NULL AS found,
    a.account_id, a.username, a.first_name, a.last_name, a.user_role
FROM {{account_requests}} r
LEFT JOIN accounts named ON named.username = r.username
LEFT JOIN accounts a ON a.account_id = coalesce(r.account_id, named.account_id)
WHERE verb = 'find'
