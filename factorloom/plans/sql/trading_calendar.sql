-- The days on which any symbol has a close.
SELECT trade_date, count(*) AS n_symbols,
    lead(trade_date) OVER (ORDER BY trade_date) AS next_trade_date,
    trade_date = max(trade_date) OVER (PARTITION BY last_day(trade_date)) AS is_month_last
FROM ({{closing_bars}})
GROUP BY trade_date
