-- The last known value at every month-end, for the rows of source_values.
WITH months AS (
    SELECT table_name, extra_months, ts_code, field,
        last_day(unnest(generate_series(
            date_trunc('month', min(day)),
            date_trunc('month', max(day)) + to_months(extra_months),
            INTERVAL 1 MONTH))) AS month_end
    FROM source_values
    GROUP BY table_name, extra_months, ts_code, field
), known AS (
    SELECT * FROM source_values
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, ts_code, field, day ORDER BY seq DESC) = 1
)
SELECT m.table_name, m.ts_code, m.month_end, m.field, k.value
FROM months m
ASOF LEFT JOIN known k
    ON m.table_name = k.table_name AND m.ts_code = k.ts_code AND m.field = k.field
    AND m.month_end >= k.day
