-- One wide row for each symbol and month that all tables in source_tables have.
WITH source_values AS (
    SELECT * FROM candidate_values WHERE table_name IN (FROM source_tables)
), monthly AS (
    SELECT ts_code, month_end, value,
        IF(table_name = 'daily_basic' AND field = 'close', 'unused', field) AS field
    FROM ({{values_at_month_ends}})
    QUALIFY count(DISTINCT table_name) OVER (PARTITION BY ts_code, month_end)
        = (SELECT count(*) FROM source_tables)
)
SELECT * FROM monthly PIVOT (max(value) FOR field IN (
    'open', 'high', 'low', 'close', 'vol', 'up_limit', 'down_limit', 'adj_factor',
    'pe', 'pe_ttm', 'pb', 'ps_ttm', 'dv_ratio', 'net_mf_vol', 'net_mf_amount',
    'netprofit_yoy', 'basic_eps_yoy', 'roe', 'roa', 'current_ratio', 'grossprofit_margin',
    'netprofit_margin', 'debt_to_assets', 'debt_to_eqt', 'revenue', 'operate_profit', 'n_income',
    'total_assets', 'total_liab', 'total_cur_assets', 'total_cur_liab',
    'n_cashflow_act', 'n_cashflow_inv_act'))
