-- Violations of the star schema's declared constraints, one row per rule.
SELECT 'fact_orphan_commodity' AS rule, CAST(count(*) AS BIGINT) AS violations FROM price_facts f
  WHERE f.commodity_id IS NOT NULL AND f.commodity_id NOT IN (SELECT commodity_id FROM commodity_dim)
UNION ALL SELECT 'fact_orphan_region', count(*) FROM price_facts f
  WHERE f.region_id IS NOT NULL AND f.region_id NOT IN (SELECT region_id FROM region_dim)
UNION ALL SELECT 'fact_duplicate_key', (SELECT count(*) FROM price_facts) -
  (SELECT count(*) FROM (SELECT DISTINCT commodity_id, region_id, price_date FROM price_facts))
UNION ALL SELECT 'fact_null_date', count(CASE WHEN price_date IS NULL THEN 1 END) FROM price_facts
UNION ALL SELECT 'fact_source_too_long', count(CASE WHEN length(source) > 50 THEN 1 END) FROM price_facts
UNION ALL SELECT 'commodity_null_name', count(CASE WHEN commodity IS NULL THEN 1 END) FROM commodity_dim
UNION ALL SELECT 'commodity_duplicate_name', (SELECT count(*) FROM commodity_dim) -
  (SELECT count(*) FROM (SELECT DISTINCT commodity FROM commodity_dim))
UNION ALL SELECT 'commodity_name_too_long', count(CASE WHEN length(commodity) > 50 THEN 1 END) FROM commodity_dim
UNION ALL SELECT 'commodity_unit_too_long', count(CASE WHEN length(unit) > 20 THEN 1 END) FROM commodity_dim
UNION ALL SELECT 'region_null_name', count(CASE WHEN region IS NULL THEN 1 END) FROM region_dim
UNION ALL SELECT 'region_name_too_long', count(CASE WHEN length(region) > 100 THEN 1 END) FROM region_dim
UNION ALL SELECT 'region_state_too_long', count(CASE WHEN length(state) > 2 THEN 1 END) FROM region_dim
