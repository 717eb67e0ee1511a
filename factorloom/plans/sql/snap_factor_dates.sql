-- The factor table with each month's last landed bar date.
SELECT f.ts_code, month_end, trade_date, f.* EXCLUDE (ts_code, month_end)
FROM ({{build_factor_table}}) f
ASOF LEFT JOIN (
    SELECT DISTINCT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date
    FROM daily_bars
    WHERE daily_bars.trade_date BETWEEN '20100101' AND '20231030'
) b ON f.ts_code = b.ts_code AND month_end >= trade_date
