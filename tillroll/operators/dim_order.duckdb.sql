-- DuckDB: order dimension, the distinct order attributes of clean_sales.
SELECT DISTINCT order_id, order_date, ship_date, ship_mode, ship_days FROM clean_sales
