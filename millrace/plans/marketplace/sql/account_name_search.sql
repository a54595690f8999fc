SELECT term, account_id, first_name, last_name, username
FROM (SELECT *, unnest(['an', 'BR', 'ö']) AS term FROM accounts)
WHERE contains(lower(last_name), lower(term))
