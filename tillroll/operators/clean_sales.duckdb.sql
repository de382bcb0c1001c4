-- DuckDB: clean lines from line_measures (raw lines with their measures):
-- complete lines only, ids and segment trimmed and upper-cased, labels trimmed.
SELECT
    upper(trim(line_id)) AS line_id, upper(trim(order_id)) AS order_id, order_date, ship_date,
    CAST(datediff('day', order_date, ship_date) AS INTEGER) AS ship_days,
    trim(ship_mode) AS ship_mode, upper(trim(customer_id)) AS customer_id, trim(customer_name) AS customer_name,
    upper(trim(segment)) AS segment, trim(city) AS city, trim(region) AS region, trim(country) AS country,
    trim(zone) AS zone, upper(trim(product_id)) AS product_id, trim(category) AS category,
    trim(subcategory) AS subcategory, trim(product_name) AS product_name,
    sales, quantity, discount, profit, unit_price, cost, margin_pct, gross_sales,
    CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(isodow(order_date) AS INTEGER) AS weekday,
    coalesce(profit < 0, false) AS is_loss,
    coalesce(discount >= 0.5, false) AS is_deep_discount,
    coalesce(datediff('day', order_date, ship_date) < 0 OR datediff('day', order_date, ship_date) > 30, false)
        AS is_abnormal_delay,
    source_file, file_row_number
FROM line_measures
WHERE order_date IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
  AND product_id IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL AND quantity > 0
