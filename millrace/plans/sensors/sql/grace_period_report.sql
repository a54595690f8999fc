WITH decided AS (
    SELECT *, unnest([0, 1000, 5000, 60000, 3600000]::BIGINT[]) AS grace_ms FROM {{timed_readings}}
)
SELECT
    topic, grace_ms, count(*) AS readings,
    count(*) FILTER (window_end_ms + grace_ms <= stream_time_ms) AS late,
    late / readings AS late_share,
    count(DISTINCT (sensor, window_end_ms)) FILTER (window_end_ms + grace_ms <= stream_time_ms)
        AS windows_hit
FROM decided
GROUP BY topic, grace_ms
