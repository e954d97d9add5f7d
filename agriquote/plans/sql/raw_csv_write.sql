-- The landed snapshots read back: the raw text rows, empty text as null.
SELECT nullif(price_date, '') AS price_date, nullif(commodity, '') AS commodity, nullif(ticker, '') AS ticker,
       nullif(raw_price, '') AS raw_price, nullif(volume, '') AS volume, nullif(source, '') AS source,
       nullif(collected_on, '') AS collected_on
FROM raw_quotes
