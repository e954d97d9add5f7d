-- Cleaned quotes up to the last stored day that the fact table lacks.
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
valid AS (SELECT * FROM parsed WHERE price_date IS NOT NULL AND price IS NOT NULL AND commodity IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY commodity, price_date ORDER BY file_path, line_no) AS k FROM valid),
kept AS (SELECT * EXCLUDE (k) FROM ranked WHERE k = 1),
stats AS (SELECT commodity, avg(CAST(price AS DECIMAL(30,4))) AS m0, sum(CAST(price AS DECIMAL(30,4))) AS s4,
                 count(*) AS n, stddev_samp(price) AS sd FROM kept GROUP BY ALL),
flagged AS (SELECT kept.*, coalesce(price < 0 OR price > CAST(s4 AS DOUBLE) / n + 3 * sd
                                     OR price < CAST(s4 AS DOUBLE) / n - 3 * sd, false) AS is_anomaly
            FROM kept JOIN stats USING (commodity)),
last AS (SELECT max(price_date) AS d FROM price_facts),
rid AS (SELECT min(region_id) AS region_id FROM region_dim WHERE region = 'Chicago / CBOT'),
keyed AS (SELECT k.*, c.commodity_id, rid.region_id FROM kept k LEFT JOIN commodity_dim c ON c.commodity = k.commodity, rid, last
          WHERE k.price_date <= last.d)
SELECT commodity, price_date, CAST(round(CAST(price AS DECIMAL(38,4)), 2) AS DECIMAL(10,2)) AS price,
       CAST(try_strptime(collected_on, '%Y-%m-%d') AS DATE) AS collected_on, commodity_id IS NOT NULL AS known
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM price_facts f WHERE f.commodity_id = k.commodity_id
                  AND f.region_id = k.region_id AND f.price_date = k.price_date)
