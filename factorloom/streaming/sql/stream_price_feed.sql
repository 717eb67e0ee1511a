-- The universe's bars from the start of the backtest on, in the layout of the price table.
SELECT trade_date AS datetime, ts_code, open, high, low, close, vol AS volume, 0 AS openinterest
FROM ({{closing_bars}})
WHERE ts_code IN ({{index_universe}}) AND trade_date > DATE '2021-01-31'
