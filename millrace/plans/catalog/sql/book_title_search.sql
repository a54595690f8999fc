SELECT term, book_id, title, price
FROM (SELECT *, unnest(['Ba', 'eo', 'n d', 'é']) AS term FROM books)
WHERE contains(title, term)
