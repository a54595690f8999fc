SELECT word, count(*) AS occurrences
FROM (
    SELECT unnest(string_split_regex(regexp_replace(lower(text), '\W+$', ''), '\W+')) AS word
    FROM documents
    WHERE NOT regexp_full_match(lower(text), '\W+')
)
GROUP BY word
