-- Each symbol's newest daily technical factors.
SELECT * EXCLUDE predict_value
FROM ({{daily_technical_factors}})
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
