-- Top five commodities by volume since 2023-11-29 (rows with volume only).
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
m AS (SELECT commodity, count(*) AS row_count, sum(volume) AS v,
             sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n
      FROM panel WHERE price_date >= DATE '2023-11-29' AND volume IS NOT NULL GROUP BY ALL)
SELECT commodity, row_count, CAST(round(v, 0) AS DECIMAL(25,0)) AS total_volume, CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END / 100.0 AS DECIMAL(10,2)) AS avg_price
FROM m ORDER BY total_volume DESC, commodity LIMIT 5
