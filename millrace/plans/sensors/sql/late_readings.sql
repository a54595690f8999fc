SELECT topic, partition_no, offset_no, sensor, ts_ms, window_end_ms, stream_time_ms
FROM {{timed_readings}}
WHERE window_end_ms <= stream_time_ms
