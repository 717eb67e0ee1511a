-- All rebalance rows with the last market day on or before their date.
SELECT portfolio_id, w.trade_date AS given_date,
    (SELECT max(d.trade_date) FROM ({{signal_days}}) d WHERE d.trade_date <= w.trade_date)
        AS trade_date,
    ts_code, IF(isnan(weight), NULL, weight) AS weight, seq
FROM rebalance_weights w
