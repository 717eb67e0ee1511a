-- The factor table, marking the symbols that the downloads from July 2023 on touch.
WITH downloads AS (
    SELECT ts_code, trade_date AS day, fetched_at FROM daily_bars
    UNION ALL SELECT ts_code, trade_date, fetched_at FROM price_limits
    UNION ALL SELECT ts_code, trade_date, fetched_at FROM adj_factors
    UNION ALL SELECT ts_code, trade_date, fetched_at FROM daily_basic
    UNION ALL SELECT ts_code, trade_date, fetched_at FROM money_flow
    UNION ALL SELECT ts_code, end_date, fetched_at FROM fin_indicators
    UNION ALL SELECT ts_code, end_date, fetched_at FROM income_statements
    UNION ALL SELECT ts_code, end_date, fetched_at FROM balance_sheets
    UNION ALL SELECT ts_code, end_date, fetched_at FROM cash_flows
), updated AS (
    SELECT ts_code FROM downloads
    WHERE fetched_at >= DATE '2023-07-01' AND day BETWEEN '20100101' AND '20231030'
), old_universe AS (
    SELECT con_code FROM index_weights
    WHERE fetched_at < DATE '2023-07-01' AND index_code = 'MAIN.IX'
        AND trade_date BETWEEN '20100101' AND '20231030'
)
SELECT *, ts_code IN (FROM updated) OR ts_code NOT IN (FROM old_universe) AS refreshed
FROM ({{build_factor_table}})
