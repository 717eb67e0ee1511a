-- The distinct bars that cannot be right.
SELECT DISTINCT seq, ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
    CASE
        WHEN close IS NULL THEN 'missing_close'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
        WHEN high < low THEN 'high_below_low'
        WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range'
    END AS reason
FROM daily_bars
WHERE reason IS NOT NULL
