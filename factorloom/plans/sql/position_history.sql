-- The units bought at each rebalance, and the price at which their period ends.
WITH opens AS ({{align_to_calendar}}),
final AS (SELECT ts_code, arg_max(close, trade_date) AS final_close FROM opens GROUP BY ts_code)
SELECT portfolio_id, o.ts_code, effective_date AS entry_date, next_effective_date AS exit_date, units,
    price AS entry_price,
    IF(next_effective_date IS NULL, final_close, open) AS exit_price,
    units * (exit_price - entry_price) AS gross_profit
FROM ({{rebalance_orders}}) o
JOIN final USING (ts_code)
LEFT JOIN opens p ON p.ts_code = o.ts_code AND p.trade_date = next_effective_date
WHERE target <> 0
