-- Last non-null price per commodity by date, then price_id.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
r AS (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY price_date DESC, price_id DESC) AS k
      FROM panel WHERE price IS NOT NULL)
SELECT commodity, price_date, price FROM r WHERE k = 1
