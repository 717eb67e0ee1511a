-- The 14-month relative strength index.
SELECT ts_code, month_end, close, rsi
FROM ({{monthly_technicals}})
