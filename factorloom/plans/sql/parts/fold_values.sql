-- The panel's values, repeated for every fold that trains or tests on them.
SELECT fold_end AS cohort, v.*
FROM ({{walk_forward_folds}})
JOIN ({{panel_values}}) v ON trade_date <= fold_end
