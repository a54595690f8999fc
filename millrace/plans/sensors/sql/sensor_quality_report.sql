SELECT
    topic, msg_key AS sensor, count(*) AS records,
    count(*) FILTER (body IS NULL) AS undecodable,
    count(*) FILTER (body IS NOT NULL AND value IS NULL) AS no_value,
    count(*) FILTER (value <= -15 OR value >= 60) AS out_of_range,
    count(*) FILTER (value > -15 AND value < 60 AND ts_ms IS NULL) AS no_time,
    count(*) FILTER (value > -15 AND value < 60 AND ts_ms IS NOT NULL) AS usable,
    count(msg_body) - count(DISTINCT msg_body) AS resent
FROM {{temperature_members}}
GROUP BY ALL
