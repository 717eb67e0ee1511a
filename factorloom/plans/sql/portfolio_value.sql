-- Cash plus units at the day's closes.
WITH orders AS ({{rebalance_orders}}),
closes AS ({{align_to_calendar}}),
grid AS (
    SELECT portfolio_id, unnest((SELECT list(DISTINCT trade_date) FROM closes)) AS trade_date
    FROM (SELECT DISTINCT portfolio_id FROM rebalance_weights)
), cash AS (
    SELECT portfolio_id, effective_date, max(invested) * (1 - sum(target)) AS amount
    FROM orders
    GROUP BY portfolio_id, effective_date
), days AS (
    SELECT g.portfolio_id, trade_date, effective_date, coalesce(amount, 1e8) AS amount
    FROM grid g
    ASOF LEFT JOIN cash c ON g.portfolio_id = c.portfolio_id AND trade_date >= effective_date
)
SELECT portfolio_id, trade_date, max(amount) + coalesce(sum(units * close), 0) AS value
FROM days
LEFT JOIN orders USING (portfolio_id, effective_date)
LEFT JOIN closes USING (ts_code, trade_date)
GROUP BY portfolio_id, trade_date
