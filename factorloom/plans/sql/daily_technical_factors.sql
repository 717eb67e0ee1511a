-- Returns and technical factors with bars as periods.
WITH closes AS (SELECT ts_code, trade_date AS day, close FROM ({{closing_bars}}))
SELECT * RENAME (day AS trade_date) FROM ({{technical_formulas}})
