-- Temperature records with the members of their body; `body` is null unless it is a JSON object.
SELECT
    *,
    if(json_type(try_cast(msg_body AS JSON)) = 'OBJECT', msg_body::JSON, NULL) AS body,
    body ->> 'id' AS reading_id,
    body ->> 'sensorId' AS sensor_id,
    try_cast((body -> 'value')::VARCHAR AS DOUBLE) AS value,
    if(json_type(body, 'timestamp') LIKE '%BIGINT', try_cast(body ->> 'timestamp' AS BIGINT), NULL)
        AS ts_ms
FROM temperature_log
