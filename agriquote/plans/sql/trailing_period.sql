-- Panel rows dated on or after one calendar year before 2024-11-29.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT * FROM panel WHERE price_date >= DATE '2023-11-29'
