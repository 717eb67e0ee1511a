-- The mean return per fifth of each run's and month's scores.
WITH numbered AS (
    SELECT run_id, month_end, predict_value,
        row_number() OVER (PARTITION BY run_id, month_end ORDER BY mean_score, ts_code) - 1 AS i,
        count(*) OVER (PARTITION BY run_id, month_end) AS n
    FROM ({{ensemble_scores}})
    JOIN ({{monthly_returns}}) USING (ts_code, month_end)
    WHERE mean_score IS NOT NULL AND predict_value IS NOT NULL
)
SELECT run_id, month_end, (1 + 5 * i // n)::INT AS quintile, count(*) AS n_symbols,
    avg(predict_value) AS mean_return
FROM numbered
GROUP BY ALL
