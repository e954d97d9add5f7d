-- Open, high, low and close price per commodity and month.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT commodity, CAST(date_trunc('month', price_date) AS DATE) AS month,
       arg_min(price, (price_date, price_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (price_date, price_id)) AS close, count(*) AS n
FROM panel WHERE price IS NOT NULL GROUP BY ALL
