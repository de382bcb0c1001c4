-- DuckDB: the product report over sales_fact, dim_product and calendar_days,
-- as of 2015-12-31.
WITH product_rows AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory,
           f.order_id, f.customer_id, f.sales, f.profit, f.quantity, f.unit_price, f.discount, f.margin_pct,
           d.date_day
    FROM sales_fact f
    JOIN dim_product p ON f.product_id = p.product_id
    JOIN calendar_days d ON f.date_key = d.date_id
),
totals AS (
    SELECT product_id, product_name, category, subcategory,
        CAST(sum(sales) AS DECIMAL(25,2)) AS revenue,
        CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit,
        CAST(sum(quantity) AS DECIMAL(20,2)) AS total_quantity,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        CAST(sum(unit_price) AS DOUBLE) / nullif(count(unit_price), 0) AS avg_unit_price,
        CAST(sum(discount) AS DOUBLE) / nullif(count(discount), 0) AS avg_discount,
        sum(CAST(margin_pct * 100 AS HUGEINT)) AS margin_sum, count(margin_pct) AS margin_n,
        sum(CAST(profit * 100 AS HUGEINT)) AS profit_c, sum(CAST(sales * 100 AS HUGEINT)) AS sales_c,
        CAST(sum(CASE WHEN date_day >= DATE '2015-12-31' - 30 THEN sales ELSE 0 END) AS DECIMAL(25,2))
            AS revenue_30d,
        CAST(sum(CASE WHEN date_day >= DATE '2015-12-31' - 30 THEN profit ELSE 0 END) AS DECIMAL(25,2))
            AS profit_30d,
        min(date_day) AS first_sale, max(date_day) AS last_sale,
        CAST(datediff('day', min(date_day), max(date_day)) AS INTEGER) AS active_days
    FROM product_rows
    GROUP BY product_id, product_name, category, subcategory
),
grand AS (SELECT CAST(sum(revenue) * 100 AS HUGEINT) AS total_c FROM totals)
SELECT product_id, product_name, category, subcategory,
    revenue, total_profit, total_quantity, order_count, customer_count, avg_unit_price, avg_discount,
    CASE WHEN margin_n > 0 THEN CAST(CAST(sign(margin_sum) * ((2 * abs(margin_sum) + margin_n) // (2 * margin_n))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) END AS avg_margin_pct,
    CASE WHEN sales_c <> 0 THEN CAST(CAST(sign(profit_c * 10000) * sign(sales_c) *
         ((2 * abs(profit_c * 10000) + abs(sales_c)) // (2 * abs(sales_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
         END AS realized_margin_pct,
    CASE WHEN order_count > 0 THEN CAST(CAST(sign(sales_c) * ((2 * abs(sales_c) + order_count) // (2 * order_count))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(25,2)) END AS revenue_per_order,
    CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
         category ASC NULLS LAST, subcategory ASC NULLS LAST) AS INTEGER) AS revenue_rank,
    CAST(row_number() OVER (ORDER BY total_profit DESC NULLS LAST, product_id ASC NULLS LAST,
         product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST) AS INTEGER) AS profit_rank,
    CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id ASC NULLS LAST,
         product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST) AS INTEGER) AS quantity_rank,
    CASE WHEN grand.total_c <> 0 THEN CAST(CAST(
         sign(CAST(revenue * 100 AS HUGEINT) * 10000) * sign(grand.total_c) *
         ((2 * abs(CAST(revenue * 100 AS HUGEINT) * 10000) + abs(grand.total_c)) // (2 * abs(grand.total_c)))
         AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS revenue_share_pct,
    revenue_30d, profit_30d, first_sale, last_sale, active_days
FROM totals, grand
