-- DuckDB: customer dimension, the distinct customer attributes of clean_sales.
SELECT DISTINCT customer_id, customer_name, segment, city, region, country, zone FROM clean_sales
