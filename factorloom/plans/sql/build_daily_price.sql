-- The universe's price table up to the end of the study's data.
SELECT * FROM ({{stream_price_feed}}) WHERE datetime <= DATE '2023-10-30'
