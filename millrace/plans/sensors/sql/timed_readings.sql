-- Readings with the greatest time that their partition had seen before them.
SELECT
    *,
    window_start_ms + 5000 AS window_end_ms,
    max(ts_ms) OVER (
        PARTITION BY topic, partition_no ORDER BY offset_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stream_time_ms
FROM {{readings}}
