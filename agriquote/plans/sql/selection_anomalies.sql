-- Rows beyond three sample deviations of the selection's commodity mean, newest first.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
st AS (SELECT commodity, CAST(sum(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (count(price) * 100.0) AS m,
              stddev_samp(CAST(price AS DOUBLE)) AS sd
       FROM panel GROUP BY ALL)
SELECT p.price_id, p.commodity, p.price_date, p.price,
       round_even(m * 100, 0) / 100 AS mean_price,
       round_even((m + 3 * sd) * 100, 0) / 100 AS upper_limit,
       round_even((m - 3 * sd) * 100, 0) / 100 AS lower_limit
FROM panel p JOIN st USING (commodity)
WHERE CAST(p.price AS DOUBLE) > m + 3 * sd OR CAST(p.price AS DOUBLE) < m - 3 * sd
ORDER BY p.price_date DESC
