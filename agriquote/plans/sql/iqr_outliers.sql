-- Panel rows strictly outside their commodity's interquartile fences (k = 1.5).
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
q AS (SELECT commodity, quantile_cont(CAST(price * 100 AS DOUBLE), [0.25, 0.5, 0.75]) AS qq FROM panel WHERE price IS NOT NULL GROUP BY ALL),
fe AS (SELECT commodity, qq[1] AS q1c, qq[2] AS q2c, qq[3] AS q3c,
              qq[1] - 1.5 * (qq[3] - qq[1]) AS lo, qq[3] + 1.5 * (qq[3] - qq[1]) AS hi FROM q)
SELECT p.price_id, p.commodity, p.price_date, p.price
FROM panel p JOIN fe USING (commodity)
WHERE CAST(p.price * 100 AS DOUBLE) < lo OR CAST(p.price * 100 AS DOUBLE) > hi
