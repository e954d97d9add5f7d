-- Volume-weighted mean price per commodity and month (rows with price and positive volume).
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
m AS (SELECT commodity, CAST(date_trunc('month', price_date) AS DATE) AS month,
             sum(CAST(price * 100 AS HUGEINT) * CAST(volume * 100 AS HUGEINT)) AS pv,
             sum(CAST(volume * 100 AS HUGEINT)) AS v, sum(volume) AS total_volume
      FROM panel WHERE price IS NOT NULL AND volume > 0 GROUP BY ALL)
SELECT commodity, month,
       CAST(sign(pv) * ((2 * abs(pv) + v) // (2 * v)) / 100.0 AS DECIMAL(10,2)) AS vwap,
       CAST(total_volume AS DECIMAL(25,2)) AS total_volume
FROM m
