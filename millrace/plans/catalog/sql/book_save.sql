WITH decided AS (
    SELECT
        *,
        CASE
            WHEN title IS NULL
                OR length(regexp_replace(title, '^[\s\v]+|[\s\v]+$', '', 'g')) NOT BETWEEN 2 AND 50
                OR pub_year > year(received_at AT TIME ZONE 'UTC') OR price < 0
                THEN 'invalid'
            WHEN verb = 'create' THEN 'created'
            WHEN book_id IN (SELECT book_id FROM books) THEN 'updated'
            ELSE 'not_found'
        END AS outcome
    FROM {{book_requests}}
), accepted AS (
    SELECT * REPLACE (if(
        outcome = 'updated',
        book_id,
        (SELECT coalesce(max(book_id), 0) FROM books)
            + row_number() OVER (PARTITION BY outcome ORDER BY received_at, request_id)
    ) AS book_id)
    FROM decided
    WHERE outcome IN ('created', 'updated')
), saved AS (
    SELECT
        request_id, book_id,
        coalesce(description, printf(
            $$id=%d, title='%s', author='%s', publishingDate=%s, publisher='%s', price=%s$$,
            book_id, title, coalesce(author, 'null'), coalesce(pub_year::VARCHAR, 'null'),
            coalesce(publisher, 'null'), coalesce(price::VARCHAR, 'null')
        )) AS description,
        row_number() OVER (PARTITION BY book_id ORDER BY received_at DESC, request_id DESC) = 1
            AS is_final
    FROM accepted
)
FROM (SELECT request_id, outcome FROM decided) LEFT JOIN saved USING (request_id)
