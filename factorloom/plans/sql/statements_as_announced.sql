-- Income statement figures as they had been published by each month-end.
WITH published AS (
    SELECT * REPLACE (
        strptime(ann_date, '%Y%m%d')::DATE AS ann_date, strptime(end_date, '%Y%m%d')::DATE AS end_date)
    FROM income_statements
    WHERE ann_date IS NOT NULL
), months AS (
    SELECT ts_code,
        last_day(unnest(generate_series(
            date_trunc('month', min(ann_date)),
            date_trunc('month', max(ann_date)) + INTERVAL 2 MONTH,
            INTERVAL 1 MONTH))) AS month_end
    FROM published
    GROUP BY ts_code
)
SELECT ts_code, month_end, max(end_date) AS period_end,
    last(revenue ORDER BY end_date, ann_date, seq)
        FILTER (revenue IS NOT NULL) AS revenue,
    last(operate_profit ORDER BY end_date, ann_date, seq)
        FILTER (operate_profit IS NOT NULL) AS operate_profit,
    last(n_income ORDER BY end_date, ann_date, seq)
        FILTER (n_income IS NOT NULL) AS n_income
FROM months
JOIN published USING (ts_code)
WHERE ann_date <= month_end
GROUP BY ts_code, month_end
