WITH points AS (
    SELECT
        sensor,
        any_value(mean) FILTER (topic = 'external-temperature') AS x,
        any_value(mean) FILTER (topic = 'temperature') AS y
    FROM {{all_windows}}
    GROUP BY sensor, window_start_ms
    HAVING x IS NOT NULL AND y IS NOT NULL
), lines AS (
    SELECT sensor, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY sensor
    HAVING count(*) >= 3 AND max(x) - min(x) >= 1
)
SELECT lines.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM lines JOIN points USING (sensor)
GROUP BY ALL
