-- Each rebalance's target shares times the factors of the month-end before it.
WITH scores AS (
    SELECT ts_code, month_end, field, score
    FROM (SELECT ts_code, month_end, COLUMNS(* EXCLUDE (ts_code, month_end, trade_date))::DOUBLE FROM ({{monthly_zscores}}))
    UNPIVOT (score FOR field IN (COLUMNS(* EXCLUDE (ts_code, month_end))))
), rebalances AS (
    SELECT portfolio_id, signal_date,
        IF(signal_date = last_day(signal_date), signal_date, last_day(signal_date - INTERVAL 1 MONTH)) AS month_end
    FROM ({{rebalance_schedule}})
), covered AS (
    SELECT portfolio_id, signal_date, field,
        count(*) AS n_covered, sum(target_share) AS covered_share, sum(target_share * score) AS exposure
    FROM ({{target_positions}})
    JOIN rebalances USING (portfolio_id, signal_date)
    JOIN scores USING (ts_code, month_end)
    WHERE target_share <> 0
    GROUP BY ALL
)
SELECT portfolio_id, signal_date, field AS factor, month_end,
    coalesce(n_covered, 0) AS n_covered,
    coalesce(covered_share, 0) AS covered_share,
    IF(abs(exposure) >= 1e-9, exposure, 0) AS exposure
FROM (SELECT *, unnest((SELECT list(field) FROM ({{feature_names}}))) AS field FROM rebalances)
LEFT JOIN covered USING (portfolio_id, signal_date, field)
