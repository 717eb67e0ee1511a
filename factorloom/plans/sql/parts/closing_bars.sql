-- Per symbol and day, the latest version of the bar that has a close.
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, open, high, low, close, vol
FROM daily_bars
WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_code, daily_bars.trade_date ORDER BY seq DESC) = 1
