-- Trailing 30-row mean per commodity, null unless all 30 rows have a price.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
w AS (SELECT *, count(price) OVER fr AS k, sum(CAST(price * 100 AS BIGINT)) OVER fr AS s FROM panel
      WINDOW fr AS (PARTITION BY commodity ORDER BY price_date, price_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT price_id, commodity, price_date, price, CASE WHEN k = 30 THEN CAST(s AS DOUBLE) / 3000.0 END AS ma FROM w
