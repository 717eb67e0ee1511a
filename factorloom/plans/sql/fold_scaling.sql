-- Fill value and scale per fold and field.
WITH fit_values AS ({{fold_values}})
SELECT * RENAME (cohort AS fold_end) FROM ({{fitted_scales}})
