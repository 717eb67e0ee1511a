-- The market days between two consecutive trading days of a symbol.
WITH steps AS (
    SELECT ts_code, trade_date AS resume_date,
        lag(trade_date) OVER (PARTITION BY ts_code ORDER BY trade_date) AS previous_date
    FROM ({{closing_bars}})
)
SELECT ts_code, min(trade_date) AS first_missed, max(trade_date) AS last_missed,
    count(*) AS n_days, resume_date
FROM steps
JOIN ({{trading_calendar}}) ON trade_date > previous_date AND trade_date < resume_date
GROUP BY ts_code, resume_date
