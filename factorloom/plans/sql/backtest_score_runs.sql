-- The backtest figures with the runs' trade tables as rebalance tables.
WITH rebalance_weights AS (SELECT *, month_end AS seq FROM ({{build_trade_table}}))
SELECT * FROM ({{backtest_report}})
