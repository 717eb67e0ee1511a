-- Once all rows have arrived, the results are those of one backtest over the whole table.
SELECT * FROM ({{backtest_report}})
