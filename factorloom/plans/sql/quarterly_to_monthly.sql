-- All income statements at month-ends.
WITH candidate_values AS ({{extract_values}}),
source_tables AS (VALUES ('income_statements')),
joined AS ({{common_months}})
SELECT ts_code, month_end, revenue, operate_profit, n_income FROM joined
