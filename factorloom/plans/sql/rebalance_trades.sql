-- The differences between target and current shares.
SELECT portfolio_id, effective_date, ts_code, IF(target > current_share, 'buy', 'sell') AS side, price,
    abs(target - current_share) AS traded_share, traded_share * wealth AS traded_value,
    0.0003 * traded_value AS commission, 0.0001 * traded_value AS slippage
FROM ({{rebalance_orders}})
WHERE traded_share > 1e-12
