-- The panel, scaled by all its rows.
WITH target_values AS (SELECT 0 AS cohort, * FROM ({{panel_values}})),
fit_values AS (SELECT * FROM target_values)
SELECT * EXCLUDE cohort FROM ({{scaled_rows}})
