-- The correlation of every two model features.
WITH features AS (
    SELECT * FROM ({{scaled_values}}) JOIN ({{feature_names}}) USING (field)
)
SELECT a.field AS factor_a, b.field AS factor_b,
    IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM features a
JOIN features b ON a.ts_code = b.ts_code AND a.month_end IS NOT DISTINCT FROM b.month_end
WHERE a.place < b.place
GROUP BY a.field, b.field
