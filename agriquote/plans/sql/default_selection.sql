-- First four names over the last 365 days of the panel.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
names AS (SELECT DISTINCT commodity FROM panel ORDER BY commodity LIMIT 4),
last AS (SELECT max(price_date) AS d FROM panel)
SELECT p.* FROM panel p, last
WHERE p.commodity IN (SELECT commodity FROM names)
  AND p.price_date BETWEEN last.d - INTERVAL 365 DAY AND last.d
