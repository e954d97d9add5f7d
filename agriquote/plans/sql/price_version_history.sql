-- Versions of each quote: the collection days between which each price was the known one.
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
seen AS (SELECT commodity, ticker, price_date, price, file_path, line_no,
                CASE WHEN regexp_matches(collected_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(substr(collected_on, 1, 10), '%Y-%m-%d') AS DATE) END AS day
         FROM parsed WHERE commodity IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL),
daily AS (SELECT * FROM seen WHERE day IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY commodity, ticker, price_date, day ORDER BY file_path, line_no) = 1),
steps AS (SELECT *, lag(price) OVER (PARTITION BY commodity, ticker, price_date ORDER BY day) AS before FROM daily)
SELECT commodity, ticker, price_date, CAST(row_number() OVER quote AS INTEGER) AS version, price,
       day AS valid_from, lead(day) OVER quote AS valid_to
FROM steps WHERE before IS DISTINCT FROM price
WINDOW quote AS (PARTITION BY commodity, ticker, price_date ORDER BY day)
