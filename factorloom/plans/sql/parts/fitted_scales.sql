-- Fill value and scale per cohort and field, for the rows of fit_values.
WITH centred AS (
    SELECT *, avg(value) OVER (PARTITION BY cohort, field) AS mean FROM fit_values
)
SELECT cohort, field,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    max(mean) AS mean,
    IF(min(value) = max(value), 0, stddev_pop(coalesce(value, mean))) AS scale
FROM centred
GROUP BY cohort, field
