-- Mean price per commodity and month of the year over all years.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
m AS (SELECT commodity, CAST(month(price_date) AS INTEGER) AS month_of_year,
             sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n, count(DISTINCT year(price_date)) AS years
      FROM panel GROUP BY ALL)
SELECT commodity, month_of_year, CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END / 100.0 AS DECIMAL(10,2)) AS avg_price, CAST(years AS BIGINT) AS years, CAST(n AS BIGINT) AS n FROM m
