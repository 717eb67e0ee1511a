-- Every fold's test rows, scaled by that fold.
WITH fit_values AS ({{fold_values}}),
target_values AS (SELECT * FROM fit_values WHERE last_day(trade_date) = cohort)
SELECT * RENAME (cohort AS fold_end) FROM ({{scaled_rows}})
