-- Return, drawdown and Sharpe figures per portfolio.
WITH daily_values AS ({{portfolio_value}})
SELECT * FROM ({{performance_formulas}})
