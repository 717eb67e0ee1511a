-- Each period's latest non-null figures from both statements.
WITH income AS (
    SELECT ts_code, end_date, max(ann_date) AS ann_date, count(*) AS n,
        arg_max(revenue, seq) FILTER (revenue IS NOT NULL) AS revenue,
        arg_max(operate_profit, seq) FILTER (operate_profit IS NOT NULL) AS operate_profit,
        arg_max(n_income, seq) FILTER (n_income IS NOT NULL) AS n_income
    FROM income_statements
    GROUP BY ts_code, end_date
), balance AS (
    SELECT ts_code, end_date, max(ann_date) AS ann_date, count(*) AS n,
        arg_max(total_assets, seq) FILTER (total_assets IS NOT NULL) AS total_assets,
        arg_max(total_liab, seq) FILTER (total_liab IS NOT NULL) AS total_liab,
        arg_max(total_cur_assets, seq) FILTER (total_cur_assets IS NOT NULL) AS total_cur_assets,
        arg_max(total_cur_liab, seq) FILTER (total_cur_liab IS NOT NULL) AS total_cur_liab
    FROM balance_sheets
    GROUP BY ts_code, end_date
)
SELECT ts_code, strptime(end_date, '%Y%m%d')::DATE AS end_date,
    strptime(greatest(i.ann_date, b.ann_date), '%Y%m%d')::DATE AS last_ann_date,
    i.n IS NOT NULL AS has_income, b.n IS NOT NULL AS has_balance,
    revenue, operate_profit, n_income, total_assets, total_liab, total_cur_assets, total_cur_liab
FROM income i
FULL JOIN balance b USING (ts_code, end_date)
