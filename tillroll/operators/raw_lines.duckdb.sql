-- DuckDB: the raw line table from delivered order_lines rows (latest delivery
-- per exact line_id, every NULL-id row kept), without the load time.
SELECT line_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       city, region, country, zone, product_id, category, subcategory, product_name,
       sales, quantity, discount, profit, source_file, file_row_number
FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id
                                 ORDER BY delivered_at DESC, source_file DESC, file_row_number DESC) AS rn
    FROM order_lines
    WHERE line_id IS NOT NULL
)
WHERE rn = 1
UNION ALL
SELECT line_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       city, region, country, zone, product_id, category, subcategory, product_name,
       sales, quantity, discount, profit, source_file, file_row_number
FROM order_lines
WHERE line_id IS NULL
