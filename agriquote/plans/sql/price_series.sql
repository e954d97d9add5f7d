-- Prices numbered by date, commodity and price_id.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT CAST(row_number() OVER (ORDER BY price_date, commodity, price_id) AS BIGINT) AS seq,
       price_id, commodity, price_date, price FROM panel
