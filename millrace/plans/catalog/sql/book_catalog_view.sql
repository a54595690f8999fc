SELECT
    book_id, author_id, title, concat_ws(' ', first_name, last_name) AS author,
    f.name AS format_name, isbn, p.name AS publisher, published_date, price,
    row_number() OVER (ORDER BY last_name DESC, first_name NULLS FIRST, book_id, author_id)
        AS sort_no
FROM book_authors
JOIN books USING (book_id)
JOIN authors USING (author_id)
JOIN code_lists p ON p.code_id = publisher_id AND p.list_name = 'publisher'
JOIN code_lists f ON f.code_id = format_id AND f.list_name = 'format'
