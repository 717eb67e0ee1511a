-- The unscaled panel with each column's mean in place of its nulls.
SELECT ts_code, month_end, trade_date,
    coalesce(ep, avg(ep) OVER ()) AS ep,
    coalesce(ep_cut, avg(ep_cut) OVER ()) AS ep_cut,
    coalesce(bp, avg(bp) OVER ()) AS bp,
    coalesce(sp, avg(sp) OVER ()) AS sp,
    coalesce(dp, avg(dp) OVER ()) AS dp,
    coalesce(g_pe, avg(g_pe) OVER ()) AS g_pe,
    coalesce(netprofit_yoy, avg(netprofit_yoy) OVER ()) AS netprofit_yoy,
    coalesce(eps_yoy, avg(eps_yoy) OVER ()) AS eps_yoy,
    coalesce(roe, avg(roe) OVER ()) AS roe,
    coalesce(roa, avg(roa) OVER ()) AS roa,
    coalesce(total_assets, avg(total_assets) OVER ()) AS total_assets,
    coalesce(total_liabilities, avg(total_liabilities) OVER ()) AS total_liabilities,
    coalesce(equity, avg(equity) OVER ()) AS equity,
    coalesce(current_ratio, avg(current_ratio) OVER ()) AS current_ratio,
    coalesce(grossprofit_margin, avg(grossprofit_margin) OVER ()) AS grossprofit_margin,
    coalesce(netprofit_margin, avg(netprofit_margin) OVER ()) AS netprofit_margin,
    coalesce(debt_ratio, avg(debt_ratio) OVER ()) AS debt_ratio,
    coalesce(debt_to_equity_ratio, avg(debt_to_equity_ratio) OVER ()) AS debt_to_equity_ratio,
    coalesce(ma3, avg(ma3) OVER ()) AS ma3,
    coalesce(ma6, avg(ma6) OVER ()) AS ma6,
    coalesce(ma9, avg(ma9) OVER ()) AS ma9,
    coalesce(ma12, avg(ma12) OVER ()) AS ma12,
    coalesce(momentum, avg(momentum) OVER ()) AS momentum,
    coalesce(volatility, avg(volatility) OVER ()) AS volatility,
    coalesce(rsi, avg(rsi) OVER ()) AS rsi,
    ma3_cross_ma9,
    ma3_cross_ma12,
    coalesce(predict_value, avg(predict_value) OVER ()) AS predict_value,
    coalesce(shift_predict_value, avg(shift_predict_value) OVER ()) AS shift_predict_value,
    coalesce(close, avg(close) OVER ()) AS close
FROM ({{trim_warmup}})
