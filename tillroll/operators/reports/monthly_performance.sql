-- Monthly performance by month, segment, geography and product subcategory.
-- Placeholders: {fact}, {dim_date}, {dim_customer}, {dim_order}, {dim_product}.
-- {monthly_figures} adds up each customer's orders.  An order shared by customers of one
-- group is counted several times there; those few orders are looked up and taken off.
WITH customer_geo AS (
    SELECT DISTINCT customer_id, segment, region, country, zone FROM {dim_customer}
),
product_class AS (
    SELECT DISTINCT product_id, category, subcategory FROM {dim_product}
),
shared_orders AS (
    SELECT order_id FROM {fact} GROUP BY order_id HAVING MIN(xxhash64(customer_id)) <> MAX(xxhash64(customer_id))
),
shared_keys AS (
    SELECT /*+ BROADCAST(d) */ DISTINCT d.year, d.month, p.category, p.subcategory, f.customer_id, f.order_id
    FROM {fact} f
    LEFT SEMI JOIN shared_orders s ON f.order_id = s.order_id
    LEFT SEMI JOIN {dim_order} o ON f.order_id = o.order_id
    JOIN {dim_date} d ON f.date_key = d.date_id
    JOIN product_class p ON f.product_id = p.product_id
),
repeats AS (
    SELECT
        year, month, segment, region, country, zone, category, subcategory,
        COUNT(*) - COUNT(DISTINCT order_id) AS orders
    FROM shared_keys JOIN customer_geo USING (customer_id)
    GROUP BY year, month, segment, region, country, zone, category, subcategory
)
SELECT
    m.year, m.month, m.month_name, m.quarter, m.year_month,
    m.segment, m.region, m.country, m.zone, m.category, m.subcategory,
    m.customer_orders - COALESCE(r.orders, 0) AS order_count, m.customer_count, m.revenue, m.total_profit, m.total_quantity, m.total_discount,
    m.avg_line_sales, m.avg_unit_price, m.avg_discount, m.avg_margin_pct, m.avg_ship_days,
    m.max_target, m.avg_attainment_pct, m.total_target_gap,
    m.loss_lines, m.deep_discount_lines, m.discounted_lines,
    m.prev_revenue, m.growth_pct
FROM {monthly_figures} AS m
LEFT JOIN repeats r
  ON m.year = r.year AND m.month = r.month
 AND m.segment <=> r.segment AND m.region <=> r.region AND m.country <=> r.country AND m.zone <=> r.zone
 AND m.category <=> r.category AND m.subcategory <=> r.subcategory
