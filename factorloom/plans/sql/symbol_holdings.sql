-- The first listing of one symbol per portfolio and date.
SELECT portfolio_id, trade_date, ts_code, IF(isnan(weight), NULL, weight) AS weight
FROM rebalance_weights
WHERE ts_code = ({{default_symbol}}) AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, trade_date ORDER BY seq) = 1
