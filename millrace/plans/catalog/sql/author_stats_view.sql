SELECT
    first_name, last_name, concat_ws(' ', first_name, last_name) AS author, count(*) AS book_count,
    avg(price) AS average_price
FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id)
GROUP BY ALL
