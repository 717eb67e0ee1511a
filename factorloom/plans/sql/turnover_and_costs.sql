-- The trades added up per portfolio and year.
SELECT portfolio_id, year(effective_date)::INT AS year, count(DISTINCT effective_date) AS n_rebalances,
    count(*) FILTER (side = 'buy') AS n_buys, count(*) FILTER (side = 'sell') AS n_sells,
    sum(traded_share) AS turnover, sum(traded_value) AS traded_value,
    sum(commission) AS commission, sum(slippage) AS slippage
FROM ({{rebalance_trades}})
GROUP BY ALL
