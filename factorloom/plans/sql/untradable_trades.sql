-- Trades on a day without a bar, or at the price limit.
WITH limits AS (
    SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS effective_date, up_limit, down_limit
    FROM price_limits
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY seq DESC) = 1
), traded AS (
    SELECT ts_code, trade_date AS effective_date, has_bar FROM ({{align_to_calendar}})
)
SELECT portfolio_id, effective_date, ts_code, side, traded_value,
    CASE
        WHEN NOT has_bar THEN 'no_bar'
        WHEN side = 'buy' AND price >= up_limit THEN 'limit_up'
        WHEN side = 'sell' AND price <= down_limit THEN 'limit_down'
    END AS reason
FROM ({{rebalance_trades}})
JOIN traded USING (ts_code, effective_date)
LEFT JOIN limits USING (ts_code, effective_date)
WHERE reason IS NOT NULL
