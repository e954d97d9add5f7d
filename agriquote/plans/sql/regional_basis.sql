-- Monthly mean distance of regional prices from the futures prices of the same day.
WITH daily AS (SELECT commodity_id, region_id, price_date, arg_min(price, price_id) AS price
               FROM price_facts WHERE price IS NOT NULL GROUP BY ALL),
pairs AS (SELECT c.commodity_id, c.commodity, r.region_id, r.region, CAST(date_trunc('month', d.price_date) AS DATE) AS month,
                 CAST((d.price - f.price) * 100 AS HUGEINT) AS basis, CAST(f.price * 100 AS HUGEINT) AS futures
          FROM daily d JOIN commodity_dim c ON c.commodity_id = d.commodity_id JOIN region_dim r ON r.region_id = d.region_id
          JOIN daily f ON f.commodity_id = d.commodity_id AND f.price_date = d.price_date
          JOIN region_dim h ON h.region_id = f.region_id AND h.region = 'Chicago / CBOT'
          WHERE r.region <> 'Chicago / CBOT')
SELECT commodity_id, commodity, region_id, region, month, count(*) AS days,
       CAST(sign(sum(basis)) * ((2 * abs(sum(basis)) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(12,2)) AS avg_basis,
       CASE WHEN sum(futures) <> 0 THEN sum(basis) * 100.0 / sum(futures) END AS basis_pct
FROM pairs GROUP BY ALL
