-- Both models' scores, their mean and its positive part.
WITH latest AS ({{latest_scores}})
SELECT run_id, ts_code, month_end, t.score AS trees_score, k.score AS kernel_score,
    (t.score + k.score) / 2 AS mean_score, IF(mean_score < 0, 0, mean_score) AS long_score
FROM (SELECT * FROM latest WHERE model_name = 'trees') t
FULL JOIN (SELECT * FROM latest WHERE model_name = 'kernel') k USING (run_id, ts_code, month_end)
