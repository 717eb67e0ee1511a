-- A symbol's snapshots, grouped by the first later snapshot that lacks it.
WITH members AS (
    SELECT DISTINCT index_code, con_code AS ts_code, strptime(trade_date, '%Y%m%d')::DATE AS day
    FROM index_weights
), absences AS (
    SELECT index_code, ts_code, day
    FROM (SELECT DISTINCT index_code, ts_code FROM members)
    JOIN (SELECT DISTINCT index_code, day FROM members) USING (index_code)
    EXCEPT SELECT * FROM members
)
SELECT m.index_code, m.ts_code, min(m.day) AS valid_from, a.day AS valid_to, count(*) AS n_snapshots
FROM members m
ASOF LEFT JOIN absences a ON m.index_code = a.index_code AND m.ts_code = a.ts_code AND m.day < a.day
GROUP BY m.index_code, m.ts_code, a.day
