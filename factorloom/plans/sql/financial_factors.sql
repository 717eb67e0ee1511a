-- Size, liquidity and margins.
WITH candidate_values AS ({{extract_values}}),
source_tables AS (VALUES ('fin_indicators'), ('income_statements'), ('balance_sheets')),
joined AS ({{common_months}})
SELECT ts_code, month_end, total_assets, total_liabilities, equity,
    current_ratio, grossprofit_margin, netprofit_margin
FROM ({{fundamental_formulas}})
