-- Next month's return, last month's return and momentum.
SELECT ts_code, month_end, close, predict_value, shift_predict_value, momentum
FROM ({{monthly_technicals}})
