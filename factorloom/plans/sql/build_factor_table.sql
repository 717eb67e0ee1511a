-- All factors and the label, over each symbol's joined months.
WITH joined AS ({{join_monthly_sources}}),
closes AS (SELECT ts_code, month_end AS day, close FROM joined)
SELECT f.ts_code, month_end,
    ep, ep_cut, bp, sp, dp, g_pe, netprofit_yoy, eps_yoy, roe, roa,
    total_assets, total_liabilities, equity, current_ratio, grossprofit_margin, netprofit_margin,
    debt_ratio, debt_to_equity_ratio, ma3, ma6, ma9, ma12, momentum, volatility, rsi,
    ma3_cross_ma9, ma3_cross_ma12, predict_value, shift_predict_value, close
FROM ({{fundamental_formulas}}) f
JOIN ({{technical_formulas}}) t ON f.ts_code = t.ts_code AND month_end = day
