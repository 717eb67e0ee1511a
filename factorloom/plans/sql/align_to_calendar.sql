-- Every symbol on every backtest day, with its last known values.
WITH bars AS (
    SELECT * FROM ({{closing_bars}})
    WHERE trade_date > DATE '2021-01-31' AND trade_date <= DATE '2023-09-30'
), grid AS (
    SELECT ts_code, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS trade_date
    FROM (SELECT DISTINCT ts_code FROM bars)
)
SELECT ts_code, trade_date,
    last_value(b.open IGNORE NULLS) OVER days AS open,
    last_value(b.high IGNORE NULLS) OVER days AS high,
    last_value(b.low IGNORE NULLS) OVER days AS low,
    last_value(b.close IGNORE NULLS) OVER days AS close,
    last_value(b.vol IGNORE NULLS) OVER days AS volume,
    IF(count(b.close) OVER days > 0, 0, NULL) AS openinterest,
    b.close IS NOT NULL AS has_bar
FROM grid
LEFT JOIN bars b USING (ts_code, trade_date)
WINDOW days AS (PARTITION BY ts_code ORDER BY trade_date)
