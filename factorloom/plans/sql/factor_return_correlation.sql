-- Each factor's linear and rank correlation with next month's return, per month.
WITH pairs AS (
    SELECT month_end, field AS factor,
        IF(predict_value IS NULL, NULL, value) AS x, IF(value IS NULL, NULL, predict_value) AS y
    FROM ({{trim_warmup}}) UNPIVOT INCLUDE NULLS (
        value FOR field IN (COLUMNS(* EXCLUDE (ts_code, month_end, trade_date, predict_value))))
    WHERE field IN (SELECT field FROM ({{feature_names}}))
), ranks AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY month_end, factor ORDER BY round(x, 8) NULLS LAST),
        by_y AS (PARTITION BY month_end, factor ORDER BY round(y, 8) NULLS LAST)
), correlations AS (
    SELECT month_end, factor, count(x) AS n_symbols,
        count(DISTINCT round(x, 8)) > 1 AND count(DISTINCT round(y, 8)) > 1 AS varies,
        corr(x, y) AS linear, corr(x_rank, y_rank) FILTER (x IS NOT NULL) AS ranked
    FROM ranks
    GROUP BY month_end, factor
)
SELECT month_end, factor, n_symbols,
    IF(varies, IF(abs(linear) < 1e-12, 0, linear), NULL) AS ic,
    IF(varies, IF(abs(ranked) < 1e-12, 0, ranked), NULL) AS rank_ic
FROM correlations
