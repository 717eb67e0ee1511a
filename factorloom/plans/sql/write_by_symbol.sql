-- Monthly bars, with the run that last wrote each symbol.
SELECT *,
    IF(ts_code IN (SELECT ts_code FROM daily_bars WHERE fetched_at >= DATE '2023-07-01'), 2, 1)
        AS written_by
FROM ({{daily_to_monthly}})
