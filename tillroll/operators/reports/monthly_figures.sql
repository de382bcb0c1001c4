-- Every figure of the monthly report by month, segment, geography and product
-- subcategory.  Its orders are still counted once for each customer of an order.
-- Placeholders: {fact}, {dim_date}, {dim_customer}, {dim_order}, {dim_product}.
-- Lines are first summed per month, product class and customer.  Only these sums
-- meet the customer's dimension rows, and each of them is one customer of its
-- group, so customers are counted without a distinct aggregation.  Few lines share
-- such a sum, so they are brought together as they are: summing them before and
-- after would cost more, and a customer's orders can be told apart on the spot.
-- "Previous month" is the previous row within (segment, category) ordered by
-- year, month, region, country, zone, subcategory (NULLs last).  The window
-- runs on the aggregated monthly groups, whose number is set by the calendar
-- and the dimension values, not by the number of order lines.
WITH customer_geo AS (
    -- Customer rows reduced to the report's attributes; k = rows folded together.
    SELECT customer_id, segment, region, country, zone, COUNT(*) AS k
    FROM {dim_customer}
    GROUP BY customer_id, segment, region, country, zone
),
product_class AS (
    SELECT product_id, category, subcategory, COUNT(*) AS k
    FROM {dim_product}
    GROUP BY product_id, category, subcategory
),
order_rows AS (
    -- One row per order: how many dimension rows it has and their ship days.
    SELECT order_id, COUNT(*) AS k, SUM(ship_days) AS ship_days_sum, COUNT(ship_days) AS ship_days_n
    FROM {dim_order}
    GROUP BY order_id
),
lines AS (
    -- Each row stands for w rows: a fact row times its matching product and order rows.
    SELECT /*+ BROADCAST(d), REPARTITION(year_month, category, subcategory, customer_id) */
        d.year, d.month, d.month_name, d.quarter, d.year_month, p.category, p.subcategory,
        p.k AS w_p, p.k * o.k AS w, o.ship_days_sum, o.ship_days_n,
        f.customer_id, f.order_id, f.sales, f.profit, f.quantity, f.discount_amount,
        f.unit_price, f.discount, f.margin_pct,
        f.target, f.attainment_pct, f.target_gap,
        f.is_loss, f.is_deep_discount, f.has_discount
    FROM {fact} f
    JOIN {dim_date} d ON f.date_key = d.date_id
    JOIN product_class p ON f.product_id = p.product_id
    JOIN order_rows o ON f.order_id = o.order_id
),
customer_sums AS (
    SELECT
        year, month, month_name, quarter, year_month, category, subcategory, customer_id,
        COUNT(DISTINCT order_id) AS orders,
        SUM(sales * w) AS sales, SUM(CASE WHEN sales IS NOT NULL THEN w END) AS sales_n,
        SUM(profit * w) AS profit, SUM(quantity * w) AS quantity, SUM(discount_amount * w) AS discount_amount,
        SUM(unit_price * w) AS unit_price, SUM(CASE WHEN unit_price IS NOT NULL THEN w END) AS unit_price_n,
        SUM(discount * w) AS discount, SUM(CASE WHEN discount IS NOT NULL THEN w END) AS discount_n,
        SUM(margin_pct * w) AS margin_pct, SUM(CASE WHEN margin_pct IS NOT NULL THEN w END) AS margin_pct_n,
        SUM(ship_days_sum * w_p) AS ship_days, SUM(ship_days_n * w_p) AS ship_days_n,
        MAX(target) AS target,
        SUM(attainment_pct * w) AS attainment_pct,
        SUM(CASE WHEN attainment_pct IS NOT NULL THEN w END) AS attainment_pct_n,
        SUM(target_gap * w) AS target_gap,
        SUM(CASE WHEN is_loss THEN w ELSE 0 END) AS loss_lines,
        SUM(CASE WHEN is_deep_discount THEN w ELSE 0 END) AS deep_discount_lines,
        SUM(CASE WHEN has_discount THEN w ELSE 0 END) AS discounted_lines
    FROM lines
    GROUP BY year, month, month_name, quarter, year_month, category, subcategory, customer_id
),
grouped AS (
    SELECT
        year, month, month_name, quarter, year_month,
        segment, region, country, zone, category, subcategory,
        SUM(orders) AS customer_orders,
        COUNT(*) AS customer_count,
        CAST(SUM(sales * k) AS DECIMAL(25,2)) AS revenue,
        CAST(SUM(profit * k) AS DECIMAL(25,2)) AS total_profit,
        CAST(SUM(quantity * k) AS DECIMAL(20,2)) AS total_quantity,
        CAST(SUM(discount_amount * k) AS DECIMAL(25,2)) AS total_discount,
        try_divide(CAST(SUM(sales * k) AS DOUBLE), SUM(sales_n * k)) AS avg_line_sales,
        try_divide(CAST(SUM(unit_price * k) AS DOUBLE), SUM(unit_price_n * k)) AS avg_unit_price,
        try_divide(CAST(SUM(discount * k) AS DOUBLE), SUM(discount_n * k)) AS avg_discount,
        try_divide(CAST(SUM(margin_pct * k) AS DOUBLE), SUM(margin_pct_n * k)) AS avg_margin_pct,
        try_divide(CAST(SUM(ship_days * k) AS DOUBLE), SUM(ship_days_n * k)) AS avg_ship_days,
        MAX(target) AS max_target,
        try_divide(CAST(SUM(attainment_pct * k) AS DOUBLE), SUM(attainment_pct_n * k)) AS avg_attainment_pct,
        CAST(SUM(target_gap * k) AS DECIMAL(26,2)) AS total_target_gap,
        CAST(SUM(loss_lines * k) AS BIGINT) AS loss_lines,
        CAST(SUM(deep_discount_lines * k) AS BIGINT) AS deep_discount_lines,
        CAST(SUM(discounted_lines * k) AS BIGINT) AS discounted_lines
    FROM customer_sums JOIN customer_geo USING (customer_id)
    GROUP BY year, month, month_name, quarter, year_month,
             segment, region, country, zone, category, subcategory
),
with_prev AS (
    SELECT g.*,
        LAG(revenue) OVER (
            PARTITION BY segment, category
            ORDER BY year, month, region ASC NULLS LAST, country ASC NULLS LAST,
                     zone ASC NULLS LAST, subcategory ASC NULLS LAST, month_name, quarter, year_month
        ) AS prev_revenue
    FROM grouped g
)
SELECT
    year, month, month_name, quarter, year_month,
    segment, region, country, zone, category, subcategory,
    customer_orders, customer_count, revenue, total_profit, total_quantity, total_discount,
    avg_line_sales, avg_unit_price, avg_discount, avg_margin_pct, avg_ship_days,
    max_target, avg_attainment_pct, total_target_gap,
    loss_lines, deep_discount_lines, discounted_lines,
    CAST(prev_revenue AS DECIMAL(25,2)) AS prev_revenue,
    CAST(CASE WHEN prev_revenue > 0
              THEN {growth_pct}
         END AS DECIMAL(20,2)) AS growth_pct
FROM with_prev
