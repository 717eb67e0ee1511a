-- The two Sharpe ratios.
SELECT portfolio_id, sharpe_daily, sharpe_annual
FROM ({{backtest_report}})
