-- The latest version of every bar.
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, open, high, low, close, vol, seq
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ts_code, daily_bars.trade_date ORDER BY seq DESC) = 1
