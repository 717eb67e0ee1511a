-- Every value of the factor table, nulls included, one per row.
SELECT ts_code, month_end, field, value
FROM (SELECT ts_code, month_end, COLUMNS(* EXCLUDE (ts_code, month_end))::DOUBLE FROM ({{build_factor_table}}))
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (ts_code, month_end))))
