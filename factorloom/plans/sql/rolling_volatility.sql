-- The deviation of the last 24 monthly closes.
SELECT ts_code, month_end, close, volatility
FROM ({{monthly_technicals}})
