-- Thirty equal-width bins per commodity with counts (empty bins included) and the mean.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
cp AS (SELECT commodity, CAST(price * 100 AS BIGINT) AS c FROM panel WHERE price IS NOT NULL),
st0 AS (SELECT commodity, min(c) AS lo, max(c) AS hi, count(*) AS n, sum(c) AS s FROM cp GROUP BY ALL),
st AS (SELECT commodity, CASE WHEN lo = hi THEN lo - 50 ELSE lo END AS lo,
              CASE WHEN lo = hi THEN hi + 50 ELSE hi END AS hi, n, s FROM st0),
placed AS (SELECT cp.commodity, least((cp.c - st.lo) * 30 // (st.hi - st.lo), 29) AS bin
           FROM cp JOIN st USING (commodity)),
cnt AS (SELECT commodity, bin, count(*) AS k FROM placed GROUP BY ALL),
grid AS (SELECT st.*, b.bin FROM st, range(30) b(bin))
SELECT g.commodity, CAST(g.bin AS INTEGER) AS bin,
       CAST(g.lo * 30 + g.bin * (g.hi - g.lo) AS DOUBLE) / 3000.0 AS bin_start,
       CAST(g.lo * 30 + (g.bin + 1) * (g.hi - g.lo) AS DOUBLE) / 3000.0 AS bin_end,
       CAST(coalesce(k, 0) AS BIGINT) AS count,
       CAST(g.s AS DOUBLE) / (g.n * 100.0) AS mean_price
FROM grid g LEFT JOIN cnt USING (commodity, bin)
