WITH texts AS (
    SELECT body ->> if(json_type(body, 'payload') = 'OBJECT', '$.payload.line', '$.payload') AS text
    FROM {{topic_bodies}}
    WHERE topic = 'connect-lines' AND json_type(body, 'schema') = 'OBJECT'
), pieces AS (
    SELECT string_split_regex(coalesce(text, 'null') || chr(10), '\r\n|\r|\n') AS lines FROM texts
)
SELECT line, count(*) AS copies
FROM (SELECT unnest(array_pop_back(lines)) AS line FROM pieces)
GROUP BY line
