-- The signals that take effect.
SELECT portfolio_id, signal_date, effective_date,
    lead(effective_date) OVER (PARTITION BY portfolio_id ORDER BY signal_date) AS next_effective_date,
    count(*) AS n_symbols
FROM ({{signal_listings}})
GROUP BY portfolio_id, signal_date, effective_date
