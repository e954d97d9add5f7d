-- Commodities by unrounded mean price, lowest first, nulls last.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
m AS (SELECT commodity, CASE WHEN count(price) > 0 THEN CAST(sum(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (count(price) * 100.0) END AS avg_price
      FROM panel GROUP BY ALL)
SELECT commodity, avg_price, CAST(row_number() OVER (ORDER BY avg_price ASC NULLS LAST, commodity) AS INTEGER) AS position FROM m
