-- Moving averages of the monthly close, and their flags.
SELECT ts_code, month_end, close, ma3, ma6, ma9, ma12, ma3_cross_ma9, ma3_cross_ma12
FROM ({{monthly_technicals}})
