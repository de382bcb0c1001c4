-- DuckDB: product dimension, the distinct product attributes of clean_sales.
SELECT DISTINCT product_id, product_name, category, subcategory FROM clean_sales
