-- Raw lines and vendor-bar rows unioned by column name.
SELECT file_path, line_no, price_date, commodity, ticker, raw_price, volume, source, collected_on FROM raw_quotes
UNION ALL
SELECT NULL, NULL, strftime(bar_date, '%Y-%m-%d'), NULL, ticker, NULL, NULL, NULL, strftime(fetched_on, '%Y-%m-%d')
FROM vendor_bars
