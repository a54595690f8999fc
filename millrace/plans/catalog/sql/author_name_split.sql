SELECT
    request_id,
    if(len(words) = 0, '', words[1]) AS first_name,
    if(len(words) > 1, words[-1], NULL) AS last_name,
    first_name || coalesce(' ' || last_name, '') AS display_name
FROM (SELECT *, regexp_extract_all(author, '[^\s\v]+') AS words FROM {{book_requests}})
