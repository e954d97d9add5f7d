-- Basket mean of the latest prices against the 30th-latest, in percent.
WITH panel AS (SELECT f.price_id, c.commodity, c.ticker, f.price_date, f.price, f.volume FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
r AS (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY price_date DESC, price_id DESC) AS k FROM panel),
lp AS (SELECT commodity, price, row_number() OVER (PARTITION BY commodity ORDER BY price_date DESC, price_id DESC) AS j
       FROM panel WHERE price IS NOT NULL),
cur AS (SELECT sum(CAST(price * 100 AS BIGINT)) AS sc, count(*) AS nc FROM lp WHERE j = 1),
base AS (SELECT sum(CAST(price * 100 AS BIGINT)) AS sb, count(price) AS nb FROM r WHERE k = 30)
SELECT CAST(sc AS DOUBLE) / (nc * 100.0) AS current_price,
       CASE WHEN nb > 0 THEN CAST(sb AS DOUBLE) / (nb * 100.0) END AS base_price,
       CASE WHEN nb = 0 THEN NULL WHEN sb = 0 THEN 0.0
            ELSE round_even((CAST(sc AS DOUBLE) * nb - CAST(sb AS DOUBLE) * nc) * 1000.0 / (CAST(sb AS DOUBLE) * nc), 0) / 10.0 END AS change_pct
FROM cur, base WHERE nc > 0
