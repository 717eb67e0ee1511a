-- The findings for each portfolio and date.
WITH listings AS (
    SELECT portfolio_id, trade_date, ts_code, IF(isnan(weight), NULL, weight) AS weight,
        ts_code IN (SELECT ts_code FROM daily_bars) AS is_known,
        row_number() OVER (PARTITION BY portfolio_id, trade_date, ts_code ORDER BY seq) = 1 AS is_first
    FROM rebalance_weights
)
SELECT portfolio_id, trade_date, count(*) AS n_rows, count(DISTINCT ts_code) AS n_symbols,
    count(*) FILTER (is_first AND weight IS NULL) AS n_missing_weights,
    coalesce(sum(weight) FILTER (is_first), 0) AS weight_sum,
    abs(weight_sum - 1) <= 1e-6 AS sums_to_one,
    count(*) FILTER (is_first AND NOT is_known) AS n_unknown_symbols,
    coalesce(trade_date IN (SELECT trade_date FROM ({{closing_bars}})), false) AS is_trading_day
FROM listings
GROUP BY portfolio_id, trade_date
