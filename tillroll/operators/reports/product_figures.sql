-- Figures of every product attribute combination.
-- Placeholders: {fact}, {dim_date}, {dim_product}, {as_of} and exact ratios.
-- Lines are added up per product id; the attribute rows of an id then share its figures.
-- The revenue share divides by a total computed once as a scalar subquery.
WITH per_id AS (
    SELECT /*+ BROADCAST(d) */ f.product_id,
        CAST(SUM(f.sales) AS DECIMAL(25,2)) AS revenue,
        CAST(SUM(f.profit) AS DECIMAL(25,2)) AS total_profit,
        CAST(SUM(f.quantity) AS DECIMAL(20,2)) AS total_quantity,
        COUNT(DISTINCT f.order_id) AS order_count,
        COUNT(DISTINCT f.customer_id) AS customer_count,
        try_divide(CAST(SUM(f.unit_price) AS DOUBLE), COUNT(f.unit_price)) AS avg_unit_price,
        try_divide(CAST(SUM(f.discount) AS DOUBLE), COUNT(f.discount)) AS avg_discount,
        CAST(SUM(f.margin_pct) AS DECIMAL(25,2)) AS margin_sum,
        COUNT(f.margin_pct) AS margin_lines,
        CAST(SUM(CASE WHEN d.date_day >= date_sub({as_of}, 30) THEN f.sales ELSE 0 END) AS DECIMAL(25,2)) AS revenue_30d,
        CAST(SUM(CASE WHEN d.date_day >= date_sub({as_of}, 30) THEN f.profit ELSE 0 END) AS DECIMAL(25,2)) AS profit_30d,
        MIN(d.date_day) AS first_sale,
        MAX(d.date_day) AS last_sale
    FROM {fact} f
    JOIN {dim_date} d ON f.date_key = d.date_id
    GROUP BY f.product_id
),
totals AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory, i.* EXCEPT (product_id),
        CAST({avg_margin_pct} AS DECIMAL(15,2)) AS avg_margin_pct,
        CAST({realized_margin_pct} AS DECIMAL(20,2)) AS realized_margin_pct,
        CAST({revenue_per_order} AS DECIMAL(25,2)) AS revenue_per_order,
        DATEDIFF(last_sale, first_sale) AS active_days
    FROM per_id i
    JOIN {dim_product} p ON i.product_id = p.product_id
),
shared AS (
    SELECT *, (SELECT CAST(SUM(revenue) AS DECIMAL(27,2)) FROM totals) AS all_revenue FROM totals
)
SELECT
    product_id, product_name, category, subcategory,
    revenue, total_profit, total_quantity, order_count, customer_count,
    avg_unit_price, avg_discount, avg_margin_pct, realized_margin_pct, revenue_per_order,
    CAST({revenue_share_pct} AS DECIMAL(20,2)) AS revenue_share_pct,
    revenue_30d, profit_30d, first_sale, last_sale, active_days
FROM shared
