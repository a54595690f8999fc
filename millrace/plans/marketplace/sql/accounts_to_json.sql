WITH timed AS (
    SELECT
        *,
        created AT TIME ZONE 'UTC' AS t,
        [year(t), month(t), day(t), hour(t), minute(t), second(t), microsecond(t) % 1000000 * 1000]
            AS parts,
        CASE WHEN parts[7] > 0 THEN 7 WHEN parts[6] > 0 THEN 6 WHEN t IS NOT NULL THEN 5 END
            AS shown
    FROM accounts
)
SELECT
    account_id, account_id::VARCHAR AS msg_key,
    json_object(
        'id', account_id, 'firstName', first_name, 'lastName', last_name, 'age', age,
        'phone', phone, 'username', username, 'role', user_role, 'active', active,
        'created', parts[:shown]
    )::VARCHAR AS msg_body
FROM timed
