WITH submitted AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS space
    FROM {{account_requests}}
    WHERE verb IN ('create', 'update')
)
SELECT request_id, rule_set, field_name, invalid_value
FROM submitted, LATERAL (
    VALUES
        ('declared', 'username', username, length(coalesce(username, '')) BETWEEN 2 AND 15),
        ('declared', 'first_name', first_name, length(first_name) BETWEEN 2 AND 15),
        ('declared', 'last_name', last_name, length(last_name) BETWEEN 2 AND 15),
        ('declared', 'age', age::VARCHAR, coalesce(age, 0) > 0),
        ('declared', 'phone', phone, dialable),
        ('declared', 'password', NULL, strong),
        ('manual', 'first_name', first_name,
            length(trim(coalesce(first_name, ''), space)) BETWEEN 2 AND 15),
        ('manual', 'last_name', last_name,
            length(trim(coalesce(last_name, ''), space)) BETWEEN 2 AND 15),
        ('manual', 'username', username, regexp_full_match(coalesce(username, ''), '\w{2,15}')),
        ('manual', 'password', NULL, coalesce(strong, false))
) checks(rule_set, field_name, invalid_value, passes)
WHERE NOT passes
