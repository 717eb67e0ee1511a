-- The return of each calendar year.
WITH daily_values AS ({{portfolio_value}})
SELECT * FROM ({{annual_return_formulas}})
