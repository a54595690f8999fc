-- Window statistics over all readings.
SELECT
    topic, sensor, window_start_ms, count(*) AS readings, sum(value) AS total, avg(value) AS mean,
    min(value) AS lowest, max(value) AS highest, max(ts_ms) AS last_ms
FROM {{readings}}
GROUP BY ALL
