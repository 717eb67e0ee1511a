-- The standardized panel as feature arrays and labels.
SELECT ts_code, month_end, trade_date, IF(trade_date <= DATE '2021-01-31', 'train', 'test') AS split,
    list(coalesce(value, 0) ORDER BY place) FILTER (place IS NOT NULL) AS features,
    coalesce(max(value) FILTER (field = 'predict_value'), 0) AS label
FROM ({{scaled_values}})
LEFT JOIN ({{feature_names}}) USING (field)
WHERE month_end IS NOT NULL
GROUP BY ts_code, month_end, trade_date
