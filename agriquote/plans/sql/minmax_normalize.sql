-- Prices rescaled to 0-100 over each commodity's range.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
r AS (SELECT commodity, min(CAST(price * 100 AS BIGINT)) AS lo, max(CAST(price * 100 AS BIGINT)) AS hi FROM panel GROUP BY ALL)
SELECT p.price_id, p.commodity, p.price_date,
       CASE WHEN hi > lo THEN CAST(CAST(p.price * 100 AS BIGINT) - lo AS DOUBLE) * 100.0 / CAST(hi - lo AS DOUBLE) END AS normalized
FROM panel p JOIN r USING (commodity)
