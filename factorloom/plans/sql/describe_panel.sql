-- A summary of every numeric column of the standardized panel.
WITH summary AS (
    SELECT field, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM ({{scaled_values}})
    GROUP BY field
)
SELECT field, n_values,
    IF(abs(mean) < 1e-9, 0, mean) AS mean,
    IF(abs(std) < 1e-9, 0, std) AS std,
    IF(abs(min_value) < 1e-9, 0, min_value) AS min_value,
    IF(abs(p25) < 1e-9, 0, p25) AS p25,
    IF(abs(p50) < 1e-9, 0, p50) AS p50,
    IF(abs(p75) < 1e-9, 0, p75) AS p75,
    IF(abs(max_value) < 1e-9, 0, max_value) AS max_value
FROM summary
