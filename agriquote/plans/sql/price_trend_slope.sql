-- Least-squares slope of price on the day number since 2023-11-29.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
r AS (SELECT commodity, CAST(price AS DOUBLE) AS y, CAST(price_date - DATE '1970-01-01' AS DOUBLE) AS x,
             CAST(price * 100 AS BIGINT) AS c, price_date
      FROM panel WHERE price IS NOT NULL AND price_date >= DATE '2023-11-29'),
g AS (SELECT commodity, count(*) AS n, regr_slope(y, x) AS slope, sum(c) AS s,
             min(price_date) AS d0, max(price_date) AS d1 FROM r GROUP BY ALL)
SELECT commodity, n, slope,
       CASE WHEN s <> 0 THEN slope * 365.0 / (CAST(s AS DOUBLE) / (n * 100.0)) * 100.0 END AS slope_pct_year
FROM g WHERE d0 < d1
