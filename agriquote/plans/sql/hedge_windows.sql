-- Runs of days whose price lies above the upper quartile of the commodity's year before.
WITH panel AS (SELECT f.price_id, f.price_date, c.commodity, f.price FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id WHERE f.price IS NOT NULL),
daily AS (SELECT commodity, price_date, arg_min(price, price_id) AS price FROM panel GROUP BY ALL),
judged AS (SELECT d.commodity, d.price_date, d.price,
                  d.price_date - (SELECT min(price_date) FROM daily f WHERE f.commodity = d.commodity) >= 365
                  AND d.price > (SELECT quantile_cont(CAST(b.price AS DOUBLE) * 100, 0.75) / 100 FROM daily b
                                 WHERE b.commodity = d.commodity AND b.price_date < d.price_date
                                   AND b.price_date >= d.price_date - 365) AS good
           FROM daily d),
runs AS (SELECT *, count(*) FILTER (WHERE good IS NOT TRUE) OVER (PARTITION BY commodity ORDER BY price_date) AS run
         FROM judged)
SELECT commodity, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS days,
       max(price) AS best_price, min(price_date) FILTER (WHERE price = top) AS best_date
FROM (SELECT *, max(price) OVER (PARTITION BY commodity, run) AS top FROM runs WHERE good)
GROUP BY commodity, run
