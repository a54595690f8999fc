WITH requests AS (
    SELECT DISTINCT
        request_id, entity, if(entity = 'book', book_id, author_id) AS target_id,
        dense_rank() OVER (ORDER BY received_at, request_id) AS turn
    FROM write_requests
    WHERE entity IN ('book', 'author') AND verb = 'delete'
), deleted_books AS (
    SELECT book_id, min(turn) AS turn
    FROM requests JOIN books ON entity = 'book' AND target_id = book_id
    GROUP BY book_id
), links AS (
    FROM book_authors LEFT JOIN deleted_books USING (book_id)
), author_attempts AS (
    SELECT author_id, r.turn, coalesce(r.turn < freed, false) AS blocked
    FROM requests r
    JOIN authors ON entity = 'author' AND target_id = author_id
    LEFT JOIN (
        SELECT author_id, max(coalesce(turn, 'infinity'::DOUBLE)) AS freed FROM links GROUP BY ALL
    ) USING (author_id)
), outcomes(turn, outcome) AS (
    SELECT turn, 'deleted' FROM deleted_books
    UNION ALL SELECT turn, 'blocked' FROM author_attempts WHERE blocked
    UNION ALL SELECT min(turn), 'deleted' FROM author_attempts WHERE NOT blocked GROUP BY author_id
)
SELECT
    request_id, entity, target_id, coalesce(outcome, 'not_found') AS outcome,
    count(links.book_id) AS links_removed
FROM requests LEFT JOIN outcomes USING (turn) LEFT JOIN links USING (turn)
GROUP BY ALL
