-- DuckDB: the customer report over sales_fact, calendar_days, dim_customer and
-- dim_order, as of 2015-12-31.
WITH attribute_rows AS (SELECT customer_id, count(*) AS k FROM dim_customer GROUP BY customer_id),
cuts AS (
    SELECT quantile_cont(CAST(spent * k AS DOUBLE), [0.25, 0.5, 0.75]) AS q
    FROM (SELECT customer_id, sum(sales) AS spent FROM sales_fact GROUP BY customer_id) JOIN attribute_rows USING (customer_id)
),
lines AS (
    SELECT f.*, o.ship_mode FROM sales_fact f
    JOIN calendar_days d ON f.date_key = d.date_id
    JOIN dim_order o ON f.order_id = o.order_id
),
modes AS (
    SELECT customer_id, ship_mode FROM lines WHERE ship_mode IS NOT NULL GROUP BY customer_id, ship_mode
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, ship_mode) = 1
),
sums AS (
    SELECT customer_id, min(date_key) AS first_order, max(date_key) AS last_order,
        count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
        sum(sales) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
        sum(CAST(sales * 100 AS HUGEINT)) AS s, count(sales) AS s_n,
        sum(CAST(unit_price * 100 AS HUGEINT)) AS p, count(unit_price) AS p_n,
        sum(CAST(discount * 10000 AS HUGEINT)) AS d, count(discount) AS d_n
    FROM lines GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.segment, c.city, c.region, c.country, c.zone,
    last_order AS recency_date, orders AS order_count, CAST(revenue AS DECIMAL(25,2)) AS revenue,
    CAST(profit AS DECIMAL(25,2)) AS total_profit, CAST(quantity AS DECIMAL(20,2)) AS total_quantity, products AS product_count,
    CASE WHEN s_n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) + s_n) // (2 * s_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) END AS avg_line_sales,
    CASE WHEN p_n > 0 THEN CAST(CAST(sign(p) * ((2 * abs(p) + p_n) // (2 * p_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(15,2)) END AS avg_unit_price,
    CASE WHEN d_n > 0 THEN CAST(CAST(sign(d) * ((2 * abs(d) + d_n) // (2 * d_n)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4)) END AS avg_discount,
    m.ship_mode AS preferred_ship_mode, first_order, last_order,
    CAST(last_order - first_order AS INTEGER) AS lifetime_days,
    CASE WHEN DATE '2015-12-31' - last_order <= 30 THEN 'Active' WHEN DATE '2015-12-31' - last_order <= 90 THEN 'At risk'
         WHEN DATE '2015-12-31' - last_order <= 180 THEN 'Dormant' ELSE 'Lost' END AS status,
    q[3] AS p75, q[2] AS p50, q[1] AS p25,
    CASE WHEN revenue >= q[3] THEN 'VIP' WHEN revenue >= q[2] THEN 'Important'
         WHEN revenue >= q[1] THEN 'Standard' ELSE 'Occasional' END AS value_tier
FROM dim_customer c JOIN sums ON c.customer_id = sums.customer_id LEFT JOIN modes m ON c.customer_id = m.customer_id CROSS JOIN cuts
