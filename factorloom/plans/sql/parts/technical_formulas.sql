-- Returns and technical factors for the rows of closes (ts_code, day, close).
WITH neighbours AS (
    SELECT *, lag(close) OVER days AS previous, lead(close) OVER days AS next,
        row_number() OVER days AS number
    FROM closes
    WINDOW days AS (PARTITION BY ts_code ORDER BY day)
), rolling AS (
    SELECT *,
        IF(count(close) OVER last3 = 3, avg(close) OVER last3, NULL) AS ma3,
        IF(count(close) OVER last6 = 6, avg(close) OVER last6, NULL) AS ma6,
        IF(count(close) OVER last9 = 9, avg(close) OVER last9, NULL) AS ma9,
        IF(count(close) OVER last12 = 12, avg(close) OVER last12, NULL) AS ma12,
        CASE
            WHEN count(close) OVER last24 < 24 THEN NULL
            WHEN min(close) OVER last24 = max(close) OVER last24 THEN 0
            ELSE stddev_samp(close) OVER last24
        END AS volatility,
        sum(IF(close > previous, close - previous, 0)) OVER last14 AS gains,
        sum(IF(close < previous, previous - close, 0)) OVER last14 AS losses
    FROM neighbours
    WINDOW
        last3 AS (PARTITION BY ts_code ORDER BY day ROWS 2 PRECEDING),
        last6 AS (PARTITION BY ts_code ORDER BY day ROWS 5 PRECEDING),
        last9 AS (PARTITION BY ts_code ORDER BY day ROWS 8 PRECEDING),
        last12 AS (PARTITION BY ts_code ORDER BY day ROWS 11 PRECEDING),
        last14 AS (PARTITION BY ts_code ORDER BY day ROWS 13 PRECEDING),
        last24 AS (PARTITION BY ts_code ORDER BY day ROWS 23 PRECEDING)
)
SELECT ts_code, day, close,
    100 * (next - close) / nullif(close, 0) AS predict_value,
    100 * (close - previous) / nullif(previous, 0) AS shift_predict_value,
    close - previous AS momentum,
    ma3, ma6, ma9, ma12,
    IF(ma3 - ma9 > 1e-9, 1, 0) AS ma3_cross_ma9,
    IF(ma3 - ma12 > 1e-9, 1, 0) AS ma3_cross_ma12,
    volatility,
    IF(number >= 14, 100 * gains / nullif(gains + losses, 0), NULL) AS rsi
FROM rolling
