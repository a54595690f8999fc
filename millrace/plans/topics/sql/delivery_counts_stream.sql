WITH events AS (
    SELECT
        msg_key AS client, to_timestamp(floor(epoch(record_ts) / 5) * 5) AS interval_start,
        body ->> 'event' AS event,
        if(json_type(body, 'partition') LIKE '%BIGINT', (body ->> 'partition')::BIGINT, NULL)
            AS target
    FROM {{topic_bodies}}
    WHERE topic = 'producer-sends'
)
SELECT
    client, interval_start, count(*) FILTER (event = 'sent') AS sent,
    count(*) FILTER (event = 'acked') AS acked, count(*) FILTER (event = 'failed') AS failed,
    list_sort(list_distinct(list(if(event = 'sent', NULL, target)))) AS partitions
FROM events
WHERE event IN ('sent', 'acked', 'failed')
GROUP BY client, interval_start
