SELECT
    min(author_id) AS author_id, count(DISTINCT author_id) AS author_count, count(*) AS book_count,
    avg(price) AS average_price
FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id)
GROUP BY lower(strip_accents(first_name)), lower(strip_accents(last_name))
