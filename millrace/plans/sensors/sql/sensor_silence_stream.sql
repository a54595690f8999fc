WITH times AS (
    SELECT msg_key AS sensor, record_ts, count(*) AS records
    FROM temperature_log
    WHERE msg_key IS NOT NULL
    GROUP BY ALL
), pauses AS (
    SELECT *, epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER history > 60000000 AS resumes
    FROM times
    WINDOW history AS (PARTITION BY sensor ORDER BY record_ts)
), spans AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY sensor ORDER BY record_ts) AS span
    FROM pauses
)
SELECT
    sensor, max(record_ts) AS last_seen, min(record_ts) AS active_since,
    sum(records)::BIGINT AS records
FROM spans
GROUP BY sensor, span
HAVING epoch_us(last_seen) + 60000000 < (SELECT epoch_us(max(record_ts)) FROM times)
