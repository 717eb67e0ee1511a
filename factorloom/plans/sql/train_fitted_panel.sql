-- The panel, scaled by its training rows.
WITH target_values AS (SELECT 0 AS cohort, * FROM ({{panel_values}})),
fit_values AS (SELECT * FROM target_values WHERE trade_date <= DATE '2021-01-31')
SELECT * EXCLUDE cohort FROM ({{scaled_rows}})
