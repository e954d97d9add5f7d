-- Quartiles, whiskers and outlier counts per commodity.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
q AS (SELECT commodity, quantile_cont(CAST(price * 100 AS DOUBLE), [0.25, 0.5, 0.75]) AS qq FROM panel WHERE price IS NOT NULL GROUP BY ALL),
fe AS (SELECT commodity, qq[1] AS q1c, qq[2] AS q2c, qq[3] AS q3c,
              qq[1] - 1.5 * (qq[3] - qq[1]) AS lo, qq[3] + 1.5 * (qq[3] - qq[1]) AS hi FROM q)
SELECT fe.commodity, q1c / 100 AS q1, q2c / 100 AS median, q3c / 100 AS q3,
       CAST(min(CASE WHEN CAST(p.price * 100 AS DOUBLE) >= lo THEN p.price END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN CAST(p.price * 100 AS DOUBLE) <= hi THEN p.price END) AS DOUBLE) AS upper_whisker,
       CAST(count(CASE WHEN CAST(p.price * 100 AS DOUBLE) < lo OR CAST(p.price * 100 AS DOUBLE) > hi THEN 1 END) AS BIGINT) AS outliers
FROM fe JOIN panel p ON p.commodity = fe.commodity AND p.price IS NOT NULL
GROUP BY fe.commodity, q1c, q2c, q3c
