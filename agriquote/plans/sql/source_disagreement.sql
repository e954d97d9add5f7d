-- Days on which the two spellings of the feed report different sets of prices.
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
feeds AS (SELECT commodity, price_date, ticker, price, source = 'quote-feed / exa' AS is_a, file_path, line_no FROM parsed
          WHERE source IN ('quote-feed / exa', 'Quote Feed / EXA')
            AND commodity IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL),
by_price AS (SELECT commodity, price_date, price, bool_or(is_a) AS a, bool_or(NOT is_a) AS b FROM feeds GROUP BY ALL),
only_in AS (SELECT commodity, price_date, count(*) FILTER (WHERE a AND NOT b) AS a_only, count(*) FILTER (WHERE b AND NOT a) AS b_only
            FROM by_price GROUP BY ALL HAVING bool_or(a) AND bool_or(b) AND bool_or(a <> b)),
by_ticker AS (SELECT commodity, price_date, ticker, price, bool_or(is_a) AS a, bool_or(NOT is_a) AS b FROM feeds GROUP BY ALL),
apart AS (SELECT DISTINCT commodity, price_date FROM by_ticker GROUP BY commodity, price_date, ticker
          HAVING bool_or(a) AND bool_or(b) AND bool_or(a <> b)),
firsts AS (SELECT commodity, price_date,
                  arg_min(price, struct_pack(f := file_path, l := line_no)) FILTER (WHERE is_a) AS a_price,
                  arg_min(price, struct_pack(f := file_path, l := line_no)) FILTER (WHERE NOT is_a) AS b_price
           FROM feeds GROUP BY ALL)
SELECT commodity, price_date, a_price, b_price, a_only, b_only, apart.commodity IS NOT NULL AS same_ticker
FROM only_in JOIN firsts USING (commodity, price_date) LEFT JOIN apart USING (commodity, price_date)
