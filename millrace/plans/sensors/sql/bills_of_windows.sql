-- The running bills of a relation `windows`, whose `floor` is the least difference charged.
WITH pairs AS (
    SELECT
        i.sensor, i.window_start_ms AS indoor_start_ms, o.window_start_ms AS outdoor_start_ms,
        greatest(i.last_ms, o.last_ms) AS ts_ms, greatest(i.mean - o.mean, i.floor) AS difference
    FROM windows i
    JOIN windows o ON i.sensor = o.sensor AND abs(i.last_ms - o.last_ms) <= 1000
    WHERE i.topic = 'temperature' AND o.topic = 'external-temperature'
), charges AS (
    SELECT *, coalesce(difference * (ts_ms - lag(ts_ms) OVER history), 0) AS charge
    FROM pairs
    WINDOW history AS (PARTITION BY sensor ORDER BY ts_ms, indoor_start_ms, outdoor_start_ms)
)
SELECT
    *,
    sum(charge) OVER (PARTITION BY sensor ORDER BY ts_ms, indoor_start_ms, outdoor_start_ms) AS bill
FROM charges
