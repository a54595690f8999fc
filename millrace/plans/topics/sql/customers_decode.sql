WITH decided AS (
    SELECT
        *,
        unnest(['null', 'default']) AS policy,
        if(json_type(body, 'id') LIKE '%BIGINT', try_cast(body ->> 'id' AS INT), NULL) AS id,
        if(id IS NOT NULL OR (body ->> 'id') IS NULL, body, NULL) AS fields
    FROM {{topic_bodies}}
    WHERE topic = 'customers'
)
SELECT
    policy, partition_no, offset_no, fields IS NOT NULL AS decoded,
    if(policy = 'default' AND NOT decoded, 0, id) AS customer_id, fields ->> 'name' AS name,
    fields ->> 'eik' AS eik, fields ->> 'address' AS address,
    if(decoded, NULL, msg_body) AS raw_body
FROM decided
