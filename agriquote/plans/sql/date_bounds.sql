-- Earliest and latest day of the panel.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT min(price_date) AS first_date, max(price_date) AS last_date FROM panel
