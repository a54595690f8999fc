WITH windows AS (SELECT *, 0 AS floor FROM {{all_windows}})
SELECT * EXCLUDE (charge) FROM {{bills_of_windows}}
