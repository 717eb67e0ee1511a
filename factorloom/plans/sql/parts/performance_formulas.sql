-- Return, drawdown and Sharpe figures for the rows of daily_values.
WITH peaks AS (
    SELECT *, max(value) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS peak,
        IF(peak - value < 0.01, 0, peak - value) AS down
    FROM daily_values
), spells AS (
    SELECT *, count(*) FILTER (down = 0) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS spell
    FROM peaks
), lengths AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, spell ORDER BY trade_date) - 1 AS length
    FROM spells
), figures AS (
    SELECT portfolio_id,
        count(*) AS n_days,
        arg_max(value, trade_date) AS final_value,
        ln(IF(final_value > 0, final_value / 1e8, NULL)) AS rtot,
        rtot / n_days AS ravg,
        exp(252 * ravg) - 1 AS rnorm,
        100 * rnorm AS rnorm100,
        arg_max(100 * down / peak, trade_date) AS drawdown,
        arg_max(down, trade_date) AS moneydown,
        arg_max(length, trade_date) AS drawdown_len,
        max(100 * down / peak) AS max_drawdown,
        max(down) AS max_moneydown,
        max(length) AS max_drawdown_len
    FROM lengths
    GROUP BY portfolio_id
), daily AS (
    SELECT portfolio_id,
        IF(count(DISTINCT daily_return) > 1,
            sqrt(252) * avg(daily_return) / stddev_pop(daily_return), NULL) AS sharpe_daily
    FROM ({{daily_return_formulas}})
    GROUP BY portfolio_id
), annual AS (
    SELECT portfolio_id,
        IF(count(DISTINCT annual_return) > 1,
            avg(annual_return - 0.01) / stddev_pop(annual_return), NULL) AS sharpe_annual
    FROM ({{annual_return_formulas}})
    GROUP BY portfolio_id
)
SELECT * FROM figures JOIN daily USING (portfolio_id) JOIN annual USING (portfolio_id)
