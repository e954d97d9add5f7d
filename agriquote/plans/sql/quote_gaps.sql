-- Runs of market days on which a commodity has no price, after its first one.
WITH panel AS (SELECT f.price_id, f.price_date, c.commodity, f.price FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id WHERE f.price IS NOT NULL),
days AS (SELECT price_date, row_number() OVER (ORDER BY price_date) AS day FROM (SELECT DISTINCT price_date FROM panel)),
missed AS (SELECT s.commodity, d.price_date, d.day
           FROM (SELECT commodity, min(price_date) AS first_date FROM panel GROUP BY ALL) s
           JOIN days d ON d.price_date > s.first_date
           ANTI JOIN panel p ON p.commodity = s.commodity AND p.price_date = d.price_date),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY commodity ORDER BY day) AS run FROM missed)
SELECT commodity, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days,
       max(day) = (SELECT max(day) FROM days) AS ongoing
FROM runs GROUP BY commodity, run
