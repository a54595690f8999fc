WITH lists AS (
    SELECT
        *,
        if(
            regexp_full_match((body -> 'timestamp')::VARCHAR, '\[[0-9]{1,9}(,[0-9]{1,9}){4,6}\]'),
            list_resize((body -> 'timestamp')::BIGINT[], 7, 0),
            NULL
        ) AS t
    FROM {{temperature_members}}
), instants AS (
    SELECT
        *,
        CASE
            WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts_ms)
            WHEN t[1] BETWEEN 1 AND 9999 AND t[4] < 24 AND t[5] < 60 AND t[6] < 60
                THEN try(make_timestamp(t[1], t[2], t[3], t[4], t[5], t[6]))
                    + to_microseconds(t[7] // 1000)
        END AS event_ts
    FROM lists
)
SELECT
    topic, partition_no, offset_no,
    CASE WHEN event_ts IS NULL THEN 'unusable' WHEN t IS NULL THEN 'epoch_ms' ELSE 'list' END
        AS time_form,
    event_ts AT TIME ZONE 'UTC' AS event_ts,
    epoch_ms(date_trunc('millisecond', event_ts)) AS event_ms
FROM instants
