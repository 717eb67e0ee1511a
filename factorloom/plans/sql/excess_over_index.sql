-- Each portfolio's daily returns against those of the research index.
WITH benchmark AS (
    WITH daily_values AS (
        SELECT index_code AS portfolio_id, * FROM ({{backtest_indexes}}) WHERE index_code = 'MAIN.IX'
    )
    SELECT trade_date, daily_return AS b FROM ({{daily_return_formulas}})
)
SELECT portfolio_id,
    252 * avg(daily_return - b) AS excess_return,
    sqrt(252) * stddev_pop(daily_return - b) AS tracking_error,
    excess_return / nullif(tracking_error, 0) AS information_ratio,
    covar_pop(daily_return, b) / nullif(var_pop(b), 0) AS beta
FROM ({{daily_returns}})
JOIN benchmark USING (trade_date)
WHERE daily_return IS NOT NULL AND b IS NOT NULL
GROUP BY portfolio_id
