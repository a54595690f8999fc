WITH readings AS {{readings}}
SELECT
    i.partition_no, i.offset_no, i.sensor, i.ts_ms, i.value AS indoor_value, count(*) AS matches,
    avg(o.value) AS outdoor_mean
FROM readings i
JOIN readings o ON i.sensor = o.sensor AND abs(i.ts_ms - o.ts_ms) <= 1000
WHERE i.topic = 'temperature' AND o.topic = 'external-temperature'
GROUP BY ALL
