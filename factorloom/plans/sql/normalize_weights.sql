-- Each score's share of its run and month.
SELECT run_id, ts_code, month_end,
    coalesce(sum(long_score) OVER (PARTITION BY run_id, month_end), 0) AS month_total,
    IF(month_total > 0, long_score / month_total, 0) AS weight
FROM ({{ensemble_scores}})
