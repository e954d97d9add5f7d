-- Top five by total volume, a commodity without volumes counting as zero.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id)
SELECT commodity, CAST(coalesce(sum(volume), 0) AS DECIMAL(25,2)) AS total_volume
FROM panel GROUP BY ALL ORDER BY total_volume DESC, commodity LIMIT 5
