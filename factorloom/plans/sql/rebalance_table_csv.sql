-- All rebalance rows, with null in place of NaN.
SELECT portfolio_id, trade_date, ts_code, IF(isnan(weight), NULL, weight) AS weight, seq
FROM rebalance_weights
