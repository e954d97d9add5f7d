-- Negative facts and facts beyond three sample deviations of their commodity's mean.
WITH known AS (SELECT f.*, c.commodity FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
st AS (SELECT commodity_id, sum(CAST(price * 100 AS BIGINT)) AS s, count(price) AS n,
              stddev_samp(CAST(price AS DOUBLE)) AS sd
       FROM known GROUP BY ALL),
j AS (SELECT k.*, st.s, st.n, st.sd, CAST(st.s AS DOUBLE) / (st.n * 100.0) AS m
      FROM known k JOIN st USING (commodity_id)),
l AS (SELECT *, CASE WHEN price < 0 THEN 'negative_price'
                     WHEN CAST(price AS DOUBLE) > m + 3 * sd THEN 'above_limit'
                     WHEN CAST(price AS DOUBLE) < m - 3 * sd THEN 'below_limit' END AS anomaly_type
      FROM j)
SELECT price_id, commodity, price_date, price,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(12,2)) AS mean_price,
       CAST(round(m + 3 * sd, 2) AS DECIMAL(12,2)) AS upper_limit,
       CAST(round(m - 3 * sd, 2) AS DECIMAL(12,2)) AS lower_limit,
       anomaly_type
FROM l WHERE anomaly_type IS NOT NULL ORDER BY commodity, price_date
