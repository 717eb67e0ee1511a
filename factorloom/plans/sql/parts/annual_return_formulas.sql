-- Annual returns for the rows of daily_values.
WITH years AS (
    SELECT portfolio_id, year(trade_date)::INT AS year, arg_max(value, trade_date) AS end_value
    FROM daily_values
    GROUP BY ALL
), changes AS (
    SELECT *, end_value / nullif(lag(end_value, 1, 1e8) OVER in_order, 0) - 1 AS change
    FROM years
    WINDOW in_order AS (PARTITION BY portfolio_id ORDER BY year)
)
SELECT portfolio_id, year, end_value, IF(abs(change) < 1e-12, 0, change) AS annual_return
FROM changes
