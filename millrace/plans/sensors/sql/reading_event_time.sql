WITH timed AS (
    SELECT
        *,
        if(ts_ms >= 0, ts_ms, NULL) AS own,
        max(own) OVER (
            PARTITION BY topic, partition_no ORDER BY offset_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS so_far
    FROM {{temperature_members}}
)
SELECT
    topic, partition_no, offset_no, coalesce(own, so_far, epoch_us(record_ts) // 1000) AS event_ms,
    CASE WHEN own IS NOT NULL THEN 'body' WHEN so_far IS NOT NULL THEN 'partition' ELSE 'clock' END
        AS time_source
FROM timed
