-- Facts with the year and month they are partitioned by.
SELECT *, CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month FROM price_facts
