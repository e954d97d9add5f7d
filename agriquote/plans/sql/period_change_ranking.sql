-- First and last priced row per commodity and the change, ranked largest first.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
r AS (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY price_date, price_id) AS a,
                row_number() OVER (PARTITION BY commodity ORDER BY price_date DESC, price_id DESC) AS z
      FROM panel WHERE price IS NOT NULL),
e AS (SELECT commodity,
             max(CASE WHEN a = 1 THEN price_date END) AS first_date, max(CASE WHEN a = 1 THEN price END) AS first_price,
             max(CASE WHEN z = 1 THEN price_date END) AS last_date, max(CASE WHEN z = 1 THEN price END) AS last_price
      FROM r GROUP BY ALL),
c AS (SELECT *, CASE WHEN first_price <> 0 THEN CAST(CAST(last_price * 100 AS BIGINT) - CAST(first_price * 100 AS BIGINT) AS DOUBLE) * 100.0 / CAST(CAST(first_price * 100 AS BIGINT) AS DOUBLE) END AS change_pct FROM e)
SELECT *, CAST(row_number() OVER (ORDER BY change_pct DESC NULLS LAST, commodity) AS INTEGER) AS position FROM c
