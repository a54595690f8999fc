WITH decided AS (
    SELECT
        *,
        body IS NOT NULL
            AND (value IS NOT NULL OR (body ->> 'value') IS NULL)
            AND (ts_ms IS NOT NULL OR (body ->> 'timestamp') IS NULL) AS decodes
    FROM {{temperature_members}}
    WHERE topic IN ('temperature', 'external-temperature')
)
SELECT
    topic, partition_no, offset_no, record_ts, msg_key, 'stored' AS status, reading_id, sensor_id,
    value, ts_ms, NULL AS raw_body
FROM decided
WHERE decodes
UNION ALL
SELECT
    topic, partition_no, offset_no, record_ts, msg_key, 'quarantined', NULL, NULL, NULL, NULL,
    msg_body
FROM decided
WHERE NOT decodes
