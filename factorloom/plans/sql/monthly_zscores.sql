-- The panel, scaled within each month.
WITH target_values AS (SELECT month_end AS cohort, * FROM ({{panel_values}})),
fit_values AS (SELECT * FROM target_values)
SELECT * EXCLUDE cohort FROM ({{scaled_rows}})
