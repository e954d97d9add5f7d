-- Row count, distinct commodities and mean price of the selection.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT count(*) AS rows, count(DISTINCT commodity) AS commodities,
       CASE WHEN count(price) > 0 THEN CAST(sum(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (count(price) * 100.0) END AS avg_price
FROM panel
