-- The gaps in the column that decides each replaceable factor.
WITH deciding AS (
    SELECT ts_code, roa, roa AS roe, current_ratio, grossprofit_margin, netprofit_margin,
        debt_to_assets AS debt_ratio, debt_to_eqt AS debt_to_equity_ratio
    FROM ({{join_monthly_sources}})
)
SELECT ts_code, factor, count(*) AS n_months, count(*) - count(value) AS n_missing,
    n_missing > 0 AS uses_fallback
FROM deciding UNPIVOT INCLUDE NULLS (value FOR factor IN (COLUMNS(* EXCLUDE ts_code)))
GROUP BY ts_code, factor
