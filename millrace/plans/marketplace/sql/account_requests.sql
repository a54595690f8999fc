-- The distinct account requests, and whether each keeps the declared rules.
SELECT
    *,
    length(password) >= 8 AND regexp_matches(password, '[A-Za-z]')
        AND regexp_matches(password, '[0-9]') AND regexp_matches(password, '[!#$%&?+]') AS strong,
    regexp_full_match(phone, '[0-9\s\v+()]{8,20}') AS dialable,
    coalesce(length(username) BETWEEN 2 AND 15 AND age > 0, false)
        AND coalesce(length(first_name) BETWEEN 2 AND 15, true)
        AND coalesce(length(last_name) BETWEEN 2 AND 15, true)
        AND coalesce(dialable, true) AND coalesce(strong, true) AS valid
FROM (
    SELECT DISTINCT request_id, received_at, verb, batch_id, account_id, account.*
    FROM write_requests
    WHERE entity = 'account'
)
