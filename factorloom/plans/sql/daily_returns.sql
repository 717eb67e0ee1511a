-- Daily returns and the growth curve.
WITH daily_values AS ({{portfolio_value}})
SELECT * FROM ({{daily_return_formulas}})
