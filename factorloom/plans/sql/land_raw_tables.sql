-- The number and date range of the landed rows per table and symbol.
SELECT table_name, ts_code, count(*) // count(DISTINCT field) AS n_rows,
    min(day) AS first_date, max(day) AS last_date
FROM ({{landed_values}})
GROUP BY table_name, ts_code
