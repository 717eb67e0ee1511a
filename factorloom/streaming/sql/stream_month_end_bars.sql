-- Each symbol's last values within every month that has rows.
SELECT ts_code, last_day(strptime(trade_date, '%Y%m%d')::DATE) AS month_end,
    strptime(max(trade_date), '%Y%m%d')::DATE AS last_trade_date,
    count(DISTINCT trade_date) AS n_days,
    last(open ORDER BY trade_date, seq) FILTER (open IS NOT NULL) AS open,
    last(high ORDER BY trade_date, seq) FILTER (high IS NOT NULL) AS high,
    last(low ORDER BY trade_date, seq) FILTER (low IS NOT NULL) AS low,
    last(close ORDER BY trade_date, seq) FILTER (close IS NOT NULL) AS close,
    last(vol ORDER BY trade_date, seq) FILTER (vol IS NOT NULL) AS vol
FROM daily_bars
GROUP BY ts_code, month_end
