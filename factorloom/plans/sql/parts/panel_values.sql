-- The 28 double columns of the unscaled panel, nulls included, one value per row.
SELECT * FROM ({{trim_warmup}}) UNPIVOT INCLUDE NULLS (value FOR field IN (
    COLUMNS(* EXCLUDE (ts_code, month_end, trade_date, ma3_cross_ma9, ma3_cross_ma12))))
