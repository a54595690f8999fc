WITH windows AS (SELECT *, '-infinity'::DOUBLE AS floor FROM {{punctual_windows}})
SELECT * EXCLUDE (charge) FROM {{bills_of_windows}}
