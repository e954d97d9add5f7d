-- Mean, median, deviation, extremes and quartiles per commodity, half to even at 2 decimals.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
a AS (SELECT commodity, sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n,
             stddev_samp(CAST(price AS DOUBLE)) AS sd, min(price) AS mn, max(price) AS mx,
             quantile_cont(CAST(price * 100 AS DOUBLE), [0.25, 0.5, 0.75]) AS qq
      FROM panel GROUP BY ALL),
b AS (SELECT *, CASE WHEN n > 0 THEN s // n + CASE WHEN s % n < 0 THEN -1 ELSE 0 END END AS fl FROM a),
c AS (SELECT *, s - fl * n AS rem FROM b)
SELECT commodity,
       CASE WHEN n > 0 THEN (fl + CASE WHEN 2 * rem > n THEN 1 WHEN 2 * rem = n AND fl % 2 <> 0 THEN 1 ELSE 0 END) / 100.0 END AS mean,
       round_even(qq[2], 0) / 100 AS median,
       round_even(sd * 100, 0) / 100 AS stddev,
       CAST(mn AS DOUBLE) AS min, CAST(mx AS DOUBLE) AS max,
       round_even(qq[1], 0) / 100 AS q1, round_even(qq[3], 0) / 100 AS q3
FROM c
