-- Plausible readings with their five-second window.
SELECT *, msg_key AS sensor, ts_ms - (ts_ms % 5000 + 5000) % 5000 AS window_start_ms
FROM {{temperature_members}}
WHERE msg_key IS NOT NULL AND ts_ms IS NOT NULL AND value > -15 AND value < 60
