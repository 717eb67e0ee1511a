-- The symbols of the previous list that the current one lacks.
WITH listings AS ({{signal_listings}}),
steps AS (
    SELECT portfolio_id, signal_date,
        lag(signal_date) OVER (PARTITION BY portfolio_id ORDER BY signal_date) AS previous_signal_date
    FROM (SELECT DISTINCT portfolio_id, signal_date FROM listings)
)
SELECT s.portfolio_id, s.signal_date, old.ts_code, previous_signal_date
FROM steps s
JOIN listings old ON old.portfolio_id = s.portfolio_id AND old.signal_date = previous_signal_date
ANTI JOIN listings new
    ON new.portfolio_id = s.portfolio_id AND new.signal_date = s.signal_date
    AND new.ts_code = old.ts_code
