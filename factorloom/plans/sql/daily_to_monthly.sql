-- All bars at month-ends.
WITH candidate_values AS ({{extract_values}}),
source_tables AS (VALUES ('daily_bars')),
joined AS ({{common_months}})
SELECT ts_code, month_end, open, high, low, close, vol FROM joined
