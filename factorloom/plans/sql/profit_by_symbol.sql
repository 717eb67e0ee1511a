-- Units times price changes, and costs, per portfolio and symbol.
WITH opens AS ({{align_to_calendar}}),
final AS (SELECT ts_code, arg_max(close, trade_date) AS final_close FROM opens GROUP BY ts_code)
SELECT portfolio_id, o.ts_code, count(*) FILTER (target <> 0) AS n_periods,
    sum(units * (IF(next_effective_date IS NULL, final_close, open) - price)) AS gross_profit,
    coalesce(sum(0.0004 * abs(target - current_share) * wealth)
        FILTER (abs(target - current_share) > 1e-12), 0) AS costs
FROM ({{rebalance_orders}}) o
JOIN final USING (ts_code)
LEFT JOIN opens p ON p.ts_code = o.ts_code AND p.trade_date = next_effective_date
GROUP BY portfolio_id, o.ts_code
HAVING n_periods > 0
