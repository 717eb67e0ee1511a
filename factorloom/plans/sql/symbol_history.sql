-- All bars of one symbol.
SELECT * RENAME (vol AS volume) FROM ({{closing_bars}}) WHERE ts_code = ({{default_symbol}})
