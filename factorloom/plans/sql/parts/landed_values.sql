-- The extracts' values for the universe and the period of the study.
SELECT *
FROM ({{extract_values}})
WHERE ts_code IN ({{index_universe}})
    AND day BETWEEN DATE '2010-01-01' AND DATE '2023-10-30'
