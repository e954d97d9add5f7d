-- Soybeans and names starting with 'co', first half of 2024.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT * FROM panel
WHERE (commodity = 'soybeans' OR starts_with(commodity, 'co'))
  AND price_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
