-- The folds that have both training and test rows.
WITH folds AS (
    SELECT last_day(month) AS fold_end, month::DATE - 1 AS train_end
    FROM generate_series(DATE '2021-02-01', DATE '2023-08-01', INTERVAL 1 MONTH) months(month)
)
SELECT fold_end, train_end,
    count(*) FILTER (trade_date <= train_end) AS n_train,
    count(*) FILTER (trade_date > train_end) AS n_test,
    count(DISTINCT ts_code) FILTER (trade_date > train_end) AS n_test_symbols
FROM folds
JOIN ({{trim_warmup}}) ON trade_date <= fold_end
GROUP BY fold_end, train_end
HAVING n_train > 0 AND n_test > 0
