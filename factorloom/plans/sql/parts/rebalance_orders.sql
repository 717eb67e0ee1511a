-- Every symbol listed or held at a rebalance: its shares, and the money before and after costs.
WITH targets AS ({{target_positions}}),
prices AS ({{align_to_calendar}}),
carried AS (
    SELECT t.portfolio_id, s.next_effective_date AS effective_date, t.ts_code,
        t.target_share AS old_share, t.target_share * p.open / t.entry_price AS grown_share
    FROM targets t
    JOIN ({{rebalance_schedule}}) s USING (portfolio_id, effective_date)
    JOIN prices p ON p.ts_code = t.ts_code AND p.trade_date = s.next_effective_date
    WHERE t.target_share <> 0
), shares AS (
    SELECT portfolio_id, effective_date, ts_code,
        coalesce(target_share, 0) AS target,
        1 + coalesce(sum(grown_share - old_share) OVER rebalance, 0) AS growth,
        coalesce(grown_share / nullif(growth, 0), 0) AS current_share
    FROM targets
    FULL JOIN carried USING (portfolio_id, effective_date, ts_code)
    WINDOW rebalance AS (PARTITION BY portfolio_id, effective_date)
), costs AS (
    SELECT portfolio_id, effective_date, max(growth) AS growth,
        0.0004 * sum(abs(target - current_share)) AS cost
    FROM shares
    GROUP BY portfolio_id, effective_date
), money AS (
    SELECT portfolio_id, effective_date,
        lead(effective_date) OVER earlier AS next_effective_date,
        1e8 * growth * coalesce(product(growth * (1 - cost)) OVER earlier, 1) AS wealth,
        cost
    FROM costs
    WINDOW earlier AS (PARTITION BY portfolio_id ORDER BY effective_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT portfolio_id, effective_date, next_effective_date, s.ts_code, target, current_share,
    p.open AS price, wealth, wealth * (1 - cost) AS invested,
    IF(target = 0, 0, target * invested / p.open) AS units
FROM shares s
JOIN money USING (portfolio_id, effective_date)
LEFT JOIN prices p ON p.ts_code = s.ts_code AND p.trade_date = s.effective_date
