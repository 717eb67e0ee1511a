-- Each rebalance's target holdings under the daily returns of the 252 market days up to its signal.
WITH scenario_days AS (
    SELECT portfolio_id, signal_date, trade_date
    FROM ({{rebalance_schedule}})
    JOIN ({{trading_calendar}}) ON trade_date <= signal_date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id, signal_date ORDER BY trade_date DESC) <= 252
), scenarios AS (
    SELECT portfolio_id, signal_date, sum(target_share * coalesce(shift_predict_value / 100, 0)) AS gain
    FROM scenario_days
    JOIN ({{target_positions}}) USING (portfolio_id, signal_date)
    LEFT JOIN ({{daily_technical_factors}}) USING (ts_code, trade_date)
    GROUP BY portfolio_id, signal_date, trade_date
), ranked AS (
    SELECT *, row_number() OVER (rebalance ORDER BY gain) <= ceil(count(*) OVER rebalance / 20) AS is_tail
    FROM scenarios
    WINDOW rebalance AS (PARTITION BY portfolio_id, signal_date)
), figures AS (
    SELECT portfolio_id, signal_date, count(*) AS n_days, stddev_pop(gain) * sqrt(252) AS spread,
        -max(gain) FILTER (is_tail) AS edge, -avg(gain) FILTER (is_tail) AS shortfall
    FROM ranked
    GROUP BY portfolio_id, signal_date
)
SELECT portfolio_id, signal_date, n_days,
    IF(spread < 1e-12, 0, spread) AS volatility,
    IF(abs(edge) < 1e-12, 0, edge) AS value_at_risk,
    IF(abs(shortfall) < 1e-12, 0, shortfall) AS expected_shortfall
FROM figures
