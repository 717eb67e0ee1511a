-- Profit growth and the returns on equity and assets.
WITH candidate_values AS ({{extract_values}}),
source_tables AS (VALUES ('fin_indicators'), ('income_statements'), ('balance_sheets')),
joined AS ({{common_months}})
SELECT ts_code, month_end, netprofit_yoy, eps_yoy, roe, roa
FROM ({{fundamental_formulas}})
