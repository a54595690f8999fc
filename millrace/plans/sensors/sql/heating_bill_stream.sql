WITH every_window AS {{all_windows}}, windows AS (
    SELECT *, 0 AS floor
    FROM every_window
    WHERE window_start_ms + 5000 <= ALL (
        SELECT max(last_ms)
        FROM every_window
        WHERE topic IN ('temperature', 'external-temperature')
        GROUP BY topic
    )
)
SELECT * EXCLUDE (charge) FROM {{bills_of_windows}}
