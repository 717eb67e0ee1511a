-- The days below a peak, grouped by the next day that is not.
WITH days AS (
    SELECT *, max(value) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS peak,
        peak - value >= 0.01 AS is_below
    FROM ({{portfolio_value}})
)
SELECT d.portfolio_id, min(d.trade_date) AS start_date, r.trade_date AS recovery_date,
    count(*) AS n_days, max(d.peak) AS peak_value, min(d.value) AS lowest_value,
    100 * (peak_value - lowest_value) / peak_value AS max_drawdown
FROM (SELECT * FROM days WHERE is_below) d
ASOF LEFT JOIN (SELECT * FROM days WHERE NOT is_below) r
    ON d.portfolio_id = r.portfolio_id AND d.trade_date < r.trade_date
GROUP BY d.portfolio_id, r.trade_date
