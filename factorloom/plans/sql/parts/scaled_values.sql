-- The numeric columns of the standardized panel, nulls included, one value per row.
-- A row of nulls is added, so that an empty panel still lists its columns.
WITH padded AS (SELECT * FROM ({{build_training_panel}}) UNION ALL BY NAME SELECT '' AS ts_code)
SELECT * FROM padded UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, month_end, trade_date))))
