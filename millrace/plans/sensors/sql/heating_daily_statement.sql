WITH windows AS (SELECT *, 0 AS floor FROM {{all_windows}}), days AS (
    SELECT
        sensor, epoch_ms(ts_ms)::DATE AS bill_day, count(*) AS pairs,
        sum(charge / 3600000) AS degree_hours
    FROM {{bills_of_windows}}
    GROUP BY ALL
)
SELECT *, sum(degree_hours) OVER (PARTITION BY sensor ORDER BY bill_day) AS balance FROM days
