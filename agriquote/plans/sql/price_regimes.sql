-- Best two-regime split of each commodity's prices (least summed squared deviations).
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
v AS (SELECT commodity, price, count(*) AS cnt, sum(CAST(price * 100 AS BIGINT)) AS sc
      FROM panel WHERE price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(cnt) OVER w AS n_low, sum(sc) OVER w AS s_low,
             sum(cnt) OVER (PARTITION BY commodity) AS n_all, sum(sc) OVER (PARTITION BY commodity) AS s_all,
             count(*) OVER (PARTITION BY commodity) AS k
      FROM v WINDOW w AS (PARTITION BY commodity ORDER BY price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT *, n_all - n_low AS n_high, s_all - s_low AS s_high FROM r),
s AS (SELECT *, CAST(s_low AS DOUBLE) * CAST(s_low AS DOUBLE) / n_low
               + CASE WHEN n_high > 0 THEN CAST(s_high AS DOUBLE) * CAST(s_high AS DOUBLE) / n_high ELSE 0 END AS score
      FROM c WHERE n_high > 0 OR k = 1),
b AS (SELECT *, max(score) OVER (PARTITION BY commodity) AS mx FROM s),
pick AS (SELECT commodity, arg_min(price, price) AS price FROM b WHERE score >= mx - abs(mx) * 1e-12 GROUP BY ALL)
SELECT b.commodity, b.price AS threshold, CAST(b.s_low AS DOUBLE) / (b.n_low * 100.0) AS low_mean,
       CASE WHEN b.n_high > 0 THEN CAST(b.s_high AS DOUBLE) / (b.n_high * 100.0) END AS high_mean,
       CAST(b.n_low AS BIGINT) AS low_count, CAST(b.n_high AS BIGINT) AS high_count
FROM b JOIN pick ON b.commodity = pick.commodity AND b.price = pick.price
