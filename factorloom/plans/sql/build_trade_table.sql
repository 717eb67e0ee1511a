-- The runs' weights other than 0, dated on each month's last market day.
SELECT run_id AS portfolio_id, trade_date, ts_code, month_end, weight
FROM ({{normalize_weights}})
ASOF LEFT JOIN ({{signal_days}}) ON month_end >= trade_date
WHERE weight IS DISTINCT FROM 0
