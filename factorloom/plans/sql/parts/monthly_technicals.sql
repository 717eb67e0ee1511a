-- All returns and technical factors of the monthly close.
WITH closes AS (SELECT ts_code, month_end AS day, close FROM ({{daily_to_monthly}}))
SELECT * RENAME (day AS month_end) FROM ({{technical_formulas}})
