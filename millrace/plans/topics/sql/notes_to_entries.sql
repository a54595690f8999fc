WITH notes AS (
    SELECT *, coalesce(json_keys(body), []) AS names FROM {{topic_bodies}} WHERE topic = 'notes'
), members AS (
    SELECT *, unnest(if(len(names) = 0, [NULL], names)) AS entry_name FROM notes
)
SELECT
    partition_no, offset_no, entry_name, body ->> ('/' || entry_name) AS entry_value,
    len(names)::INT AS entries
FROM members
