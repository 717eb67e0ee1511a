-- The two debt ratios.
WITH candidate_values AS ({{extract_values}}),
source_tables AS (VALUES ('fin_indicators'), ('balance_sheets')),
joined AS ({{common_months}})
SELECT ts_code, month_end, debt_ratio, debt_to_equity_ratio
FROM ({{fundamental_formulas}})
