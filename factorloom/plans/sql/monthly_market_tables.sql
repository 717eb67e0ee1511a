-- The landed daily extracts at month-ends.
WITH source_values AS (SELECT * FROM ({{landed_values}}) WHERE extra_months = 0)
SELECT * FROM ({{values_at_month_ends}})
