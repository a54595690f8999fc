SELECT if(topic = 'temperature', 'INTERNAL', 'EXTERNAL') AS label, * EXCLUDE (topic)
FROM {{all_windows}}
WHERE topic IN ('temperature', 'external-temperature')
QUALIFY window_start_ms + 5000 <= max(last_ms) OVER ()
