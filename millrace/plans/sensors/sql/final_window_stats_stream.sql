SELECT * EXCLUDE (topic)
FROM {{punctual_windows}}
WHERE topic = 'temperature'
QUALIFY window_start_ms + 5000 <= max(last_ms) OVER ()
