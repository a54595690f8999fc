-- Window statistics over the readings that were not late.
SELECT
    topic, sensor, window_start_ms, count(*) AS readings, sum(value) AS total, avg(value) AS mean,
    min(value) AS lowest, max(value) AS highest, max(ts_ms) AS last_ms
FROM {{timed_readings}}
WHERE stream_time_ms IS NULL OR stream_time_ms < window_end_ms
GROUP BY ALL
