-- The six value factors.
WITH candidate_values AS ({{extract_values}}),
source_tables AS (VALUES ('daily_basic'), ('fin_indicators')),
joined AS ({{common_months}})
SELECT ts_code, month_end, ep, ep_cut, bp, sp, dp, g_pe
FROM ({{fundamental_formulas}})
