-- The panel rows whose symbol is in the latest snapshot of the research index.
WITH members AS (
    SELECT con_code, strptime(trade_date, '%Y%m%d')::DATE AS day
    FROM index_weights
    WHERE index_code = 'MAIN.IX'
), dated AS (
    SELECT *, (SELECT max(day) FROM members WHERE day <= month_end) AS snapshot
    FROM ({{trim_warmup}})
)
SELECT * EXCLUDE snapshot FROM dated SEMI JOIN members ON con_code = ts_code AND day = snapshot
