-- DuckDB: the monthly report over sales_fact, calendar_days and the three
-- dimensions; growth uses one window per (segment, category).
WITH star AS (
    SELECT d.year, d.month, d.month_name, d.quarter, d.year_month,
           c.segment, c.region, c.country, c.zone, p.category, p.subcategory,
           o.order_id AS dim_order_id, o.ship_days,
           f.customer_id, f.sales, f.profit, f.quantity, f.discount_amount, f.unit_price, f.discount,
           f.margin_pct, f.target, f.attainment_pct, f.target_gap, f.is_loss, f.is_deep_discount, f.has_discount
    FROM sales_fact f
    JOIN calendar_days d ON f.date_key = d.date_id
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_order o ON f.order_id = o.order_id
    JOIN dim_product p ON f.product_id = p.product_id
),
grouped AS (
    SELECT year, month, month_name, quarter, year_month, segment, region, country, zone, category, subcategory,
        count(DISTINCT dim_order_id) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        CAST(sum(sales) AS DECIMAL(25,2)) AS revenue,
        CAST(sum(profit) AS DECIMAL(25,2)) AS total_profit,
        CAST(sum(quantity) AS DECIMAL(20,2)) AS total_quantity,
        CAST(sum(discount_amount) AS DECIMAL(25,2)) AS total_discount,
        CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_line_sales,
        CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_unit_price,
        CAST(sum(discount) AS DOUBLE) / nullif(count(discount), 0) AS avg_discount,
        CAST(sum(margin_pct) AS DOUBLE) / nullif(count(margin_pct), 0) AS avg_margin_pct,
        CAST(sum(ship_days) AS DOUBLE) / nullif(count(ship_days), 0) AS avg_ship_days,
        max(target) AS max_target,
        CAST(sum(attainment_pct) AS DOUBLE) / nullif(count(attainment_pct), 0) AS avg_attainment_pct,
        CAST(sum(target_gap) AS DECIMAL(26,2)) AS total_target_gap,
        CAST(count_if(is_loss) AS BIGINT) AS loss_lines,
        CAST(count_if(is_deep_discount) AS BIGINT) AS deep_discount_lines,
        CAST(count_if(has_discount) AS BIGINT) AS discounted_lines
    FROM star
    GROUP BY year, month, month_name, quarter, year_month, segment, region, country, zone, category, subcategory
),
with_prev AS (
    SELECT *, lag(revenue) OVER (PARTITION BY segment, category
        ORDER BY year, month, region ASC NULLS LAST, country ASC NULLS LAST, zone ASC NULLS LAST,
                 subcategory ASC NULLS LAST) AS prev_revenue
    FROM grouped
)
SELECT year, month, month_name, quarter, year_month, segment, region, country, zone, category, subcategory,
    order_count, customer_count, revenue, total_profit, total_quantity, total_discount,
    avg_line_sales, avg_unit_price, avg_discount, avg_margin_pct, avg_ship_days,
    max_target, avg_attainment_pct, total_target_gap, loss_lines, deep_discount_lines, discounted_lines,
    prev_revenue,
    CASE WHEN prev_revenue > 0 THEN
        CAST(CAST(sign(n) * ((2 * abs(n) + pv) // (2 * pv)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))
    END AS growth_pct
FROM (
    SELECT *, CAST((revenue - prev_revenue) * 100 AS HUGEINT) * 10000 AS n,
              CAST(prev_revenue * 100 AS HUGEINT) AS pv
    FROM with_prev
)
