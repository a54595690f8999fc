-- The distinct requests to create or update a book.
SELECT DISTINCT request_id, received_at, verb, book_id, book.*
FROM write_requests
WHERE entity = 'book' AND verb IN ('create', 'update')
