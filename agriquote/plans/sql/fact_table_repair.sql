-- The first constraint each fact breaks, and the fact that stands for it.
WITH checked AS (
  SELECT *, CASE WHEN commodity_id NOT IN (SELECT commodity_id FROM commodity_dim) THEN 'orphan_commodity'
                 WHEN region_id NOT IN (SELECT region_id FROM region_dim) THEN 'orphan_region'
                 WHEN length(source) > 50 THEN 'source_too_long' END AS fault FROM price_facts),
firsts AS (SELECT commodity_id, region_id, price_date, min(price_id) AS first_id
           FROM checked WHERE fault IS NULL GROUP BY ALL)
SELECT c.price_id, coalesce(fault, CASE WHEN first_id < c.price_id THEN 'duplicate_key' END, 'kept') AS verdict,
       CASE WHEN fault IS NULL THEN coalesce(first_id, c.price_id) END AS kept_price_id
FROM checked c LEFT JOIN firsts f ON c.commodity_id = f.commodity_id AND c.region_id = f.region_id AND c.price_date = f.price_date
