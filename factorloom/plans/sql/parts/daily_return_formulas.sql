-- Daily returns for the rows of daily_values.
WITH changes AS (
    SELECT *, value / nullif(lag(value, 1, 1e8) OVER days, 0) - 1 AS change
    FROM daily_values
    WINDOW days AS (PARTITION BY portfolio_id ORDER BY trade_date)
)
SELECT portfolio_id, trade_date, IF(abs(change) < 1e-12, 0, change) AS daily_return,
    value / 1e8 AS cumulative_growth
FROM changes
