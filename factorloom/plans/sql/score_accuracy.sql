-- Error and sign hits per run and model.
SELECT run_id, model_name, count(*) AS n_rows, avg((predict_value - score) ** 2) AS msfe,
    count(*) FILTER (score * predict_value >= 0) AS sign_hits
FROM ({{latest_scores}})
JOIN ({{build_training_panel}}) USING (ts_code, month_end)
WHERE score IS NOT NULL AND predict_value IS NOT NULL
GROUP BY run_id, model_name
