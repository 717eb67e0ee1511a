-- Coverage, nulls, zeros and conflicts per table and field.
WITH versions AS (
    SELECT table_name, field, ts_code, day, count(*) AS n, count(DISTINCT value) AS n_different,
        count(*) FILTER (value IS NULL) AS nulls, count(*) FILTER (value = 0) AS zeros
    FROM ({{extract_values}})
    GROUP BY ALL
)
SELECT table_name, field, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
    count(DISTINCT ts_code) AS n_symbols, min(day) AS first_date, max(day) AS last_date,
    sum(nulls)::BIGINT AS n_null, sum(zeros)::BIGINT AS n_zero,
    count(*) FILTER (n_different > 1) AS n_conflicts
FROM versions
GROUP BY table_name, field
