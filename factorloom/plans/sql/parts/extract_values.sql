-- Every value of the nine extracts, nulls included, one per row.
SELECT 'daily_bars' AS table_name, 0 AS extra_months, ts_code,
    strptime(trade_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM daily_bars UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, trade_date, seq, fetched_at))))
UNION ALL
SELECT 'price_limits' AS table_name, 0 AS extra_months, ts_code,
    strptime(trade_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM price_limits UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, trade_date, seq, fetched_at))))
UNION ALL
SELECT 'adj_factors' AS table_name, 0 AS extra_months, ts_code,
    strptime(trade_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM adj_factors UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, trade_date, seq, fetched_at))))
UNION ALL
SELECT 'daily_basic' AS table_name, 0 AS extra_months, ts_code,
    strptime(trade_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM daily_basic UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, trade_date, seq, fetched_at))))
UNION ALL
SELECT 'money_flow' AS table_name, 0 AS extra_months, ts_code,
    strptime(trade_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM money_flow UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, trade_date, seq, fetched_at))))
UNION ALL
SELECT 'fin_indicators' AS table_name, 2 AS extra_months, ts_code,
    strptime(end_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM fin_indicators UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, ann_date, end_date, seq, fetched_at))))
UNION ALL
SELECT 'income_statements' AS table_name, 2 AS extra_months, ts_code,
    strptime(end_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM income_statements UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, ann_date, end_date, seq, fetched_at))))
UNION ALL
SELECT 'balance_sheets' AS table_name, 2 AS extra_months, ts_code,
    strptime(end_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM balance_sheets UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, ann_date, end_date, seq, fetched_at))))
UNION ALL
SELECT 'cash_flows' AS table_name, 2 AS extra_months, ts_code,
    strptime(end_date, '%Y%m%d')::DATE AS day, seq, field, value
FROM cash_flows UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (ts_code, ann_date, end_date, seq, fetched_at))))
