SELECT
    account_id, user_role, first_name, username,
    row_number() OVER (
        ORDER BY
            list_position(['ADMIN', 'AUTHOR', 'READER'], user_role) NULLS LAST,
            lower(first_name) NULLS LAST,
            account_id
    ) AS sort_no
FROM accounts
