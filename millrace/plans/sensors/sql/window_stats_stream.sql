SELECT * EXCLUDE (topic) FROM {{all_windows}} WHERE topic = 'temperature'
