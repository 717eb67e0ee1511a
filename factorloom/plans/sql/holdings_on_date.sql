-- Each portfolio's latest list as of the end of August 2023.
SELECT portfolio_id, ts_code, trade_date, IF(isnan(weight), NULL, weight) AS weight
FROM rebalance_weights
WHERE trade_date <= DATE '2023-08-31'
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY portfolio_id)
    AND row_number() OVER (PARTITION BY portfolio_id, trade_date, ts_code ORDER BY seq) = 1
