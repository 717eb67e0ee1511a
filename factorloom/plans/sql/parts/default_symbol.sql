-- The first member, by code, of the index's last snapshot up to the end of the study.
SELECT con_code FROM index_weights
WHERE index_code = 'MAIN.IX' AND trade_date <= '20230831'
ORDER BY trade_date DESC, con_code
LIMIT 1
