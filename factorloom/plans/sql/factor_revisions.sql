-- The values in which the factor table of all downloads differs from that of the earlier ones.
WITH old_values AS (
    WITH index_weights AS (FROM index_weights WHERE fetched_at < DATE '2023-07-01'),
    daily_bars AS (FROM daily_bars WHERE fetched_at < DATE '2023-07-01'),
    price_limits AS (FROM price_limits WHERE fetched_at < DATE '2023-07-01'),
    adj_factors AS (FROM adj_factors WHERE fetched_at < DATE '2023-07-01'),
    daily_basic AS (FROM daily_basic WHERE fetched_at < DATE '2023-07-01'),
    money_flow AS (FROM money_flow WHERE fetched_at < DATE '2023-07-01'),
    fin_indicators AS (FROM fin_indicators WHERE fetched_at < DATE '2023-07-01'),
    income_statements AS (FROM income_statements WHERE fetched_at < DATE '2023-07-01'),
    balance_sheets AS (FROM balance_sheets WHERE fetched_at < DATE '2023-07-01'),
    cash_flows AS (FROM cash_flows WHERE fetched_at < DATE '2023-07-01')
    FROM ({{factor_values}})
)
SELECT ts_code, month_end, field, earlier.value AS old_value, later.value AS new_value,
    CASE
        WHEN old_value IS NULL AND new_value IS NOT NULL THEN 'filled'
        WHEN old_value IS NOT NULL AND new_value IS NULL THEN 'emptied'
        WHEN abs(old_value - new_value) > 1e-9 * greatest(1, abs(old_value), abs(new_value)) THEN 'revised'
    END AS change
FROM old_values earlier
JOIN ({{factor_values}}) later USING (ts_code, month_end, field)
WHERE change IS NOT NULL
