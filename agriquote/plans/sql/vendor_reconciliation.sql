-- Vendor closes against stored prices per commodity and day.
WITH vendor AS (
  SELECT i.commodity, b.bar_date AS price_date,
         CAST(round(CAST(round_even(b.close * 10000, 0) / 10000 AS DECIMAL(38,4)), 2) AS DECIMAL(10,2)) AS vendor_price
  FROM vendor_bars b JOIN instruments i ON b.ticker = i.ticker
  WHERE b.close IS NOT NULL AND isfinite(b.close)
  QUALIFY row_number() OVER (PARTITION BY i.commodity, b.bar_date ORDER BY b.ticker, b.fetched_on DESC, b.close) = 1),
stored AS (
  SELECT c.commodity, f.price_date, f.price AS stored_price
  FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id JOIN region_dim r ON f.region_id = r.region_id
  WHERE f.price IS NOT NULL AND r.region = 'Chicago / CBOT'
  QUALIFY row_number() OVER (PARTITION BY c.commodity, f.price_date ORDER BY f.price_id) = 1),
span AS (SELECT commodity, min(price_date) AS first_date, max(price_date) AS last_date FROM vendor GROUP BY ALL)
SELECT commodity, price_date, vendor_price, stored_price, stored_price - vendor_price AS difference,
       CASE WHEN stored_price IS NULL THEN 'vendor_only' WHEN vendor_price IS NULL THEN 'stored_only'
            WHEN stored_price = vendor_price THEN 'equal' ELSE 'different' END AS status
FROM vendor FULL JOIN stored USING (commodity, price_date) JOIN span USING (commodity)
WHERE price_date BETWEEN first_date AND last_date
