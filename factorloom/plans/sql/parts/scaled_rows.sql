-- The rows of target_values, scaled by their cohort in fit_values and put back side by side.
WITH scaled AS (
    SELECT t.* REPLACE (CASE
        WHEN mean IS NULL THEN NULL
        WHEN value IS NULL OR scale = 0 THEN 0
        ELSE (value - mean) / scale
    END AS value)
    FROM target_values t
    JOIN ({{fitted_scales}}) USING (cohort, field)
)
SELECT cohort, ts_code, month_end, trade_date,
    ep, ep_cut, bp, sp, dp, g_pe, netprofit_yoy, eps_yoy, roe, roa,
    total_assets, total_liabilities, equity, current_ratio, grossprofit_margin, netprofit_margin,
    debt_ratio, debt_to_equity_ratio, ma3, ma6, ma9, ma12, momentum, volatility, rsi,
    ma3_cross_ma9, ma3_cross_ma12, predict_value, shift_predict_value, close
FROM scaled PIVOT (max(value) FOR field IN (
    'ep', 'ep_cut', 'bp', 'sp', 'dp', 'g_pe', 'netprofit_yoy', 'eps_yoy', 'roe', 'roa',
    'total_assets', 'total_liabilities', 'equity', 'current_ratio', 'grossprofit_margin',
    'netprofit_margin', 'debt_ratio', 'debt_to_equity_ratio', 'ma3', 'ma6', 'ma9', 'ma12',
    'momentum', 'volatility', 'rsi', 'predict_value', 'shift_predict_value', 'close'))
