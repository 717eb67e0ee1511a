-- The value factors per day, with the profit growth published by then.
WITH ratios AS (
    SELECT * FROM daily_basic
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY seq DESC) = 1
), known AS (
    SELECT *, (
        SELECT last(netprofit_yoy ORDER BY end_date, ann_date, f.seq)
        FROM fin_indicators f
        WHERE f.ts_code = r.ts_code AND ann_date <= r.trade_date AND netprofit_yoy IS NOT NULL
    ) AS netprofit_yoy
    FROM ratios r
)
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, netprofit_yoy,
    1 / nullif(pe, 0) AS ep,
    1 / nullif(pe_ttm, 0) AS ep_cut,
    1 / nullif(pb, 0) AS bp,
    1 / nullif(ps_ttm, 0) AS sp,
    dv_ratio AS dp,
    netprofit_yoy * pe AS g_pe
FROM known
