-- Stored anomalies held against the median of all quotes landed for their day.
WITH parsed AS (
  SELECT file_path, line_no, ticker, source, collected_on,
         price_date AS raw_date, commodity AS raw_commodity, raw_price AS raw_text,
         lower(regexp_replace(commodity, '^[\s\x0B\x1C-\x1F\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS commodity,
         CASE WHEN regexp_matches(price_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(price_date, 1, 10), '%Y-%m-%d') AS DATE) END AS price_date,
         CASE WHEN regexp_matches(raw_price, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(raw_price AS DOUBLE))
              THEN round_even(TRY_CAST(raw_price AS DOUBLE) * 10000, 0) / 10000 END AS price,
         CASE WHEN regexp_matches(volume, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(volume AS DOUBLE))
              THEN TRY_CAST(volume AS DOUBLE) END AS volume,
         'Chicago / CBOT' AS region
  FROM raw_quotes),
landed AS (SELECT commodity, price_date, quantile_disc(price, 0.5) AS price
           FROM (SELECT DISTINCT file_path, line_no, commodity, price_date, price FROM parsed WHERE price IS NOT NULL)
           GROUP BY ALL),
known AS (SELECT f.*, c.commodity FROM price_facts f JOIN commodity_dim c ON f.commodity_id = c.commodity_id),
st AS (SELECT commodity_id, CAST(sum(CAST(price * 100 AS BIGINT)) AS DOUBLE) / (count(price) * 100.0) AS m,
              3 * stddev_samp(CAST(price AS DOUBLE)) AS spread FROM known GROUP BY ALL),
j AS (SELECT k.*, m, spread,
             CASE WHEN r.region = 'Chicago / CBOT' THEN CAST(round(CAST(l.price AS DECIMAL(38,4)), 2) AS DECIMAL(10,2)) END AS landed_price
      FROM known k JOIN st USING (commodity_id) LEFT JOIN region_dim r ON r.region_id = k.region_id
      LEFT JOIN landed l ON l.commodity = k.commodity AND l.price_date = k.price_date),
t AS (SELECT *, CASE WHEN price < 0 THEN 'negative_price' WHEN price > m + spread THEN 'above_limit'
                     WHEN price < m - spread THEN 'below_limit' END AS anomaly_type,
                CASE WHEN landed_price < 0 THEN 'negative_price' WHEN landed_price > m + spread THEN 'above_limit'
                     WHEN landed_price < m - spread THEN 'below_limit' END AS landed_type FROM j),
v AS (SELECT *, CASE WHEN landed_price IS NULL THEN 'unverified' WHEN landed_type = anomaly_type THEN 'confirmed'
                     ELSE 'refuted' END AS verdict FROM t WHERE anomaly_type IS NOT NULL)
SELECT price_id, commodity, price_date, price, anomaly_type, landed_price, verdict,
       CASE WHEN verdict = 'refuted' THEN landed_price ELSE price END AS corrected_price FROM v
