-- Each scored month's last day on which the symbol had a bar.
SELECT m.ts_code, month_end, trade_date, (month_end - trade_date)::INT AS days_back
FROM (SELECT DISTINCT ts_code, month_end FROM model_scores) m
ASOF LEFT JOIN (
    SELECT DISTINCT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date FROM daily_bars
) b ON m.ts_code = b.ts_code AND month_end >= trade_date
