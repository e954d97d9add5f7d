-- Vendor bars of catalogued tickers as the seven raw quote columns.
SELECT b.bar_date AS price_date, i.commodity, b.ticker, b.close AS raw_price, b.volume,
       'Yahoo Finance / CBOT' AS source, b.fetched_on AS collected_on
FROM vendor_bars b JOIN instruments i ON i.ticker = b.ticker
