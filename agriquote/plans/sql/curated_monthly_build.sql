-- The curated monthly layer read back.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
m AS (SELECT commodity, CAST(date_trunc('month', price_date) AS DATE) AS month,
             sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n,
             min(price) AS min_price, max(price) AS max_price,
             CAST(sum(volume) AS DECIMAL(25,2)) AS total_volume
      FROM panel GROUP BY ALL)
SELECT commodity, month, CAST(CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END / 100.0 AS DECIMAL(10,2)) AS avg_price, min_price, max_price, total_volume FROM m
