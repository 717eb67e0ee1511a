-- Total, average and annualized return.
SELECT portfolio_id, n_days, final_value, rtot, ravg, rnorm, rnorm100
FROM ({{backtest_report}})
