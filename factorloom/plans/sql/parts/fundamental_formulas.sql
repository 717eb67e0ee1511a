-- Value, growth, financial and leverage factors for the rows of joined.
SELECT ts_code, month_end,
    1 / nullif(pe, 0) AS ep,
    1 / nullif(pe_ttm, 0) AS ep_cut,
    1 / nullif(pb, 0) AS bp,
    1 / nullif(ps_ttm, 0) AS sp,
    dv_ratio AS dp,
    netprofit_yoy * pe AS g_pe,
    netprofit_yoy,
    basic_eps_yoy AS eps_yoy,
    IF(count(j.roa) OVER symbol < count(*) OVER symbol,
        n_income / nullif(total_assets - total_liab, 0), j.roe) AS roe,
    IF(count(j.roa) OVER symbol < count(*) OVER symbol,
        n_income / nullif(total_assets, 0), j.roa) AS roa,
    total_assets,
    total_liab AS total_liabilities,
    total_assets - total_liab AS equity,
    IF(count(j.current_ratio) OVER symbol < count(*) OVER symbol,
        total_cur_liab / nullif(total_cur_assets, 0), j.current_ratio) AS current_ratio,
    IF(count(j.grossprofit_margin) OVER symbol < count(*) OVER symbol,
        operate_profit / nullif(revenue, 0), j.grossprofit_margin) AS grossprofit_margin,
    IF(count(j.netprofit_margin) OVER symbol < count(*) OVER symbol,
        n_income / nullif(revenue, 0), j.netprofit_margin) AS netprofit_margin,
    IF(count(j.debt_to_assets) OVER symbol < count(*) OVER symbol,
        total_liab / nullif(total_assets, 0), j.debt_to_assets) AS debt_ratio,
    IF(count(j.debt_to_eqt) OVER symbol < count(*) OVER symbol,
        total_liab / nullif(total_assets - total_liab, 0), j.debt_to_eqt) AS debt_to_equity_ratio
FROM joined j
WINDOW symbol AS (PARTITION BY ts_code)
