-- The latest score per run, model, symbol and month, with null in place of NaN.
SELECT run_id, model_name, ts_code, month_end, IF(isnan(score), NULL, score) AS score
FROM model_scores
QUALIFY row_number() OVER (PARTITION BY run_id, model_name, ts_code, month_end ORDER BY seq DESC) = 1
