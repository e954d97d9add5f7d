-- Monthly mean, previous month present and change in percent (half away from zero).
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
m AS (SELECT commodity, CAST(date_trunc('month', price_date) AS DATE) AS month,
             sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n
      FROM panel GROUP BY ALL),
a AS (SELECT commodity, month,
             CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS ac
      FROM m),
l AS (SELECT *, lag(ac) OVER (PARTITION BY commodity ORDER BY month) AS pc FROM a),
r AS (SELECT *, CAST(ac - pc AS HUGEINT) * 10000 AS num FROM l)
SELECT commodity, strftime(month, '%Y-%m') AS month,
       CAST(ac / 100.0 AS DECIMAL(10,2)) AS avg_price,
       CAST(pc / 100.0 AS DECIMAL(10,2)) AS prev_avg_price,
       CAST(CASE WHEN pc IS NULL OR ac IS NULL OR pc = 0 THEN NULL
                 ELSE sign(num) * sign(pc) * ((2 * abs(num) + abs(pc)) // (2 * abs(pc))) END / 100.0
            AS DECIMAL(12,2)) AS change_pct
FROM r ORDER BY commodity, month
