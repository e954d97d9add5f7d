-- Each panel row with its commodity's exact mean and sample deviation.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
s AS (SELECT commodity, sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n,
             stddev_samp(CAST(price AS DOUBLE)) AS sd
      FROM panel GROUP BY ALL)
SELECT p.price_id, p.commodity, p.price_date, p.price,
       CASE WHEN n > 0 THEN CAST(s.s AS DOUBLE) / (n * 100.0) END AS mean_price, s.sd AS sd_price
FROM panel p JOIN s USING (commodity)
