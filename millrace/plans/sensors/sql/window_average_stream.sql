SELECT sensor, window_start_ms, count(*) AS readings, sum(value) AS total, avg(value) AS mean
FROM {{readings}}
WHERE topic = 'temperature' AND value < 50
GROUP BY ALL
