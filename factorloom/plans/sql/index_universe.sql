-- Every symbol that was in the research index during the study.
SELECT DISTINCT con_code AS ts_code
FROM index_weights
WHERE index_code = 'MAIN.IX' AND trade_date BETWEEN '20100101' AND '20231030'
