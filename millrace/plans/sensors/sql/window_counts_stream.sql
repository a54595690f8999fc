SELECT sensor, window_start_ms, readings, printf('Temp: %5d', readings) AS line
FROM {{all_windows}}
WHERE topic = 'temperature'
