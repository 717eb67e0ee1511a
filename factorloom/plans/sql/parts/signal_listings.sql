-- The first listing of each symbol on every signal that takes effect.
WITH days AS (
    SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS effective_date
    FROM ({{signal_days}})
    WHERE trade_date <= DATE '2023-09-30'
)
SELECT portfolio_id, trade_date AS signal_date, effective_date, ts_code,
    IF(weight IS NULL OR isnan(weight), 0, weight) AS weight
FROM rebalance_weights
JOIN days USING (trade_date)
WHERE effective_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, trade_date, ts_code ORDER BY seq) = 1
