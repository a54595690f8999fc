SELECT
    sensor_id, count(*) AS records, count(DISTINCT reading_id) AS distinct_keys,
    sum(value) AS value_sum
FROM {{temperature_members}}
WHERE topic = 'temperature' AND reading_id IS NOT NULL AND sensor_id IS NOT NULL
GROUP BY ALL
