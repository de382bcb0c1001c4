-- Figures of every customer attribute combination.
-- Placeholders: {fact}, {dim_date}, {dim_customer}, {dim_order}, {as_of} and exact ratios.
-- All attribute rows of an id carry the same figures, so lines are added up per
-- id alone and attributes are joined last.  An order with several dimension rows
-- counts its lines that many times: that number is the lines' weight.
WITH weighted AS (
    SELECT /*+ BROADCAST(d) */ f.customer_id, f.order_id, f.product_id, f.date_key,
        f.sales, f.profit, f.quantity, f.unit_price, f.discount,
        CASE WHEN d.date_id IS NOT NULL THEN o.weight END AS weight
    FROM {fact} f
    LEFT JOIN {dim_date} d ON f.date_key = d.date_id
    LEFT JOIN (SELECT order_id, CAST(COUNT(*) AS DECIMAL(9,0)) AS weight FROM {dim_order} GROUP BY order_id) o
      ON f.order_id = o.order_id
    WHERE f.customer_id IS NOT NULL
),
figures AS (
    SELECT customer_id,
        MIN(CASE WHEN weight > 0 THEN date_key END) AS first_order,
        MAX(CASE WHEN weight > 0 THEN date_key END) AS last_order,
        COUNT(DISTINCT CASE WHEN weight > 0 THEN order_id END) AS order_count,
        COUNT(DISTINCT CASE WHEN weight > 0 THEN product_id END) AS product_count,
        CAST(SUM(sales * weight) AS DECIMAL(25,2)) AS revenue,
        CAST(SUM(profit * weight) AS DECIMAL(25,2)) AS total_profit,
        CAST(SUM(quantity * weight) AS DECIMAL(20,2)) AS total_quantity,
        CAST(SUM(unit_price * weight) AS DECIMAL(25,2)) AS price_sum,
        CAST(SUM(discount * weight) AS DECIMAL(25,4)) AS discount_sum,
        CAST(SUM(CASE WHEN sales IS NOT NULL THEN weight END) AS DECIMAL(20,0)) AS sales_lines,
        CAST(SUM(CASE WHEN unit_price IS NOT NULL THEN weight END) AS DECIMAL(20,0)) AS price_lines,
        CAST(SUM(CASE WHEN discount IS NOT NULL THEN weight END) AS DECIMAL(20,0)) AS discount_lines
    FROM weighted
    GROUP BY customer_id
),
favourite_modes AS (
    SELECT customer_id, MIN_BY(ship_mode, STRUCT(-lines, ship_mode)) AS preferred_ship_mode
    FROM (
        SELECT w.customer_id, o.ship_mode, SUM(w.lines) AS lines
        FROM (SELECT customer_id, order_id, COUNT(*) AS lines FROM weighted WHERE weight > 0
              GROUP BY customer_id, order_id) w
        JOIN {dim_order} o ON w.order_id = o.order_id
        WHERE o.ship_mode IS NOT NULL
        GROUP BY w.customer_id, o.ship_mode
    )
    GROUP BY customer_id
)
SELECT
    c.customer_id, c.customer_name, c.segment, c.city, c.region, c.country, c.zone,
    g.last_order AS recency_date, g.order_count, g.revenue, g.total_profit, g.total_quantity, g.product_count,
    CAST({avg_line_sales} AS DECIMAL(15,2)) AS avg_line_sales,
    CAST({avg_unit_price} AS DECIMAL(15,2)) AS avg_unit_price,
    CAST({avg_discount} AS DECIMAL(5,4)) AS avg_discount,
    m.preferred_ship_mode, g.first_order, g.last_order, DATEDIFF(g.last_order, g.first_order) AS lifetime_days,
    CASE
        WHEN DATEDIFF({as_of}, g.last_order) <= 30 THEN 'Active'
        WHEN DATEDIFF({as_of}, g.last_order) <= 90 THEN 'At risk'
        WHEN DATEDIFF({as_of}, g.last_order) <= 180 THEN 'Dormant'
        ELSE 'Lost'
    END AS status
FROM {dim_customer} c
JOIN figures g ON c.customer_id = g.customer_id
LEFT JOIN favourite_modes m ON c.customer_id = m.customer_id
WHERE g.last_order IS NOT NULL
