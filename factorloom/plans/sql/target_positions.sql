-- Each listing's entry price and target share.
SELECT l.*, open AS entry_price, IF(open > 0, 0.95 * weight, 0) AS target_share
FROM ({{signal_listings}}) l
LEFT JOIN ({{align_to_calendar}}) p ON l.ts_code = p.ts_code AND effective_date = trade_date
