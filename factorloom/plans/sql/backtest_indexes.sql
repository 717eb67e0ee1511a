-- Portfolio values with the indexes' normalized weights as rebalance tables.
WITH latest AS (
    SELECT * REPLACE (coalesce(weight, 0) AS weight)
    FROM index_weights
    QUALIFY row_number() OVER (PARTITION BY index_code, trade_date, con_code ORDER BY seq DESC) = 1
), rebalance_weights AS (
    SELECT index_code AS portfolio_id, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
        con_code AS ts_code, seq,
        coalesce(weight / nullif(sum(weight) OVER (PARTITION BY index_code, latest.trade_date), 0), 0)
            AS weight
    FROM latest
)
SELECT portfolio_id AS index_code, trade_date, value FROM ({{portfolio_value}})
