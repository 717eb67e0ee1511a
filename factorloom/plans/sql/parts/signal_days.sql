-- The market days from the start of the backtest on.
SELECT DISTINCT trade_date FROM ({{closing_bars}}) WHERE trade_date > DATE '2021-01-31'
