-- The unscaled panel of the study period.
WITH trimmed AS (
    SELECT * FROM ({{snap_factor_dates}})
    QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY month_end) > 24
        AND row_number() OVER (PARTITION BY ts_code ORDER BY month_end DESC) > 1
)
SELECT * FROM trimmed
WHERE close IS NOT NULL AND trade_date BETWEEN DATE '2013-01-31' AND DATE '2023-08-31'
