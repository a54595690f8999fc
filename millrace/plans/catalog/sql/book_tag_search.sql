SELECT book_id, if(len(shared_tags) > 0, 'any', 'none') AS search_mode, title, shared_tags
FROM (
    SELECT *, [tag FOR tag IN ['beginner', 'cooking'] IF list_contains(tags, tag)] AS shared_tags
    FROM books
)
