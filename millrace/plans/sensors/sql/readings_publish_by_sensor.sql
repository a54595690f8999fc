WITH places AS (
    SELECT name AS msg_key, max(list_pos) AS place
    FROM code_lists
    WHERE list_name = 'known_sensor'
    GROUP BY ALL
)
SELECT topic, msg_key AS sensor, coalesce(place % 12, 0) AS target_partition, count(*) AS records
FROM temperature_log LEFT JOIN places USING (msg_key)
WHERE msg_key IS NOT NULL
GROUP BY ALL
