-- Monthly returns of the close times the adjustment factor in force on its day.
WITH factors AS (
    SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS day, arg_max(adj_factor, seq) AS factor
    FROM adj_factors
    WHERE adj_factor IS NOT NULL
    GROUP BY ALL
), adjusted AS (
    SELECT b.ts_code, trade_date, close * factor AS adj_close
    FROM ({{closing_bars}}) b
    ASOF JOIN factors f ON b.ts_code = f.ts_code AND trade_date >= day
), closes AS (
    SELECT m.ts_code, month_end AS day, adj_close AS close
    FROM ({{daily_to_monthly}}) m
    ASOF LEFT JOIN adjusted a ON m.ts_code = a.ts_code AND month_end >= trade_date
)
SELECT ts_code, day AS month_end, close AS adj_close, predict_value, shift_predict_value
FROM ({{technical_formulas}})
