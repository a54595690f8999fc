-- The complete changes to rows of the blog database.
WITH events AS (
    SELECT
        partition_no, offset_no,
        body ->> '$.payload.op' AS op,
        body ->> '$.payload.source.table' AS table_name,
        body -> if(op = 'd', '$.payload.before.id', '$.payload.after.id') AS row_id,
        body ->> '$.payload.source.file' AS file,
        body -> '$.payload.source.pos' AS pos,
        body ->> '$.payload.after.title' AS title,
        try_cast((body -> '$.payload.after.likes')::VARCHAR AS BIGINT) AS likes,
        try_cast((body -> '$.payload.ts_ms')::VARCHAR AS BIGINT) AS changed_ms
    FROM {{topic_bodies}}
    WHERE topic = 'db-changes' AND (body ->> '$.payload.source.db') = 'blog'
)
SELECT * REPLACE (row_id::BIGINT AS row_id, pos::BIGINT AS pos)
FROM events
WHERE op IN ('c', 'r', 'u', 'd') AND table_name IS NOT NULL AND file IS NOT NULL
    AND json_type(row_id) LIKE '%BIGINT' AND json_type(pos) LIKE '%BIGINT'
