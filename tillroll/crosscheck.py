"""Independent DuckDB statements of what the mart's queries return.

The mart's stages are restated in plain DuckDB SQL, one ``*.duckdb.sql``
file beside each stage's Spark code.  :func:`duckdb_query` chains them as
common table expressions over the landed tables (``order_lines``,
``sales_targets``, ``build_runs``) and appends a final select, giving one
self-contained statement per query.  Tests run both engines on the same
delivery folder and compare.  Build-time stamps are left out: no second
engine can reproduce them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent

# Stage name -> file, in dependency order.
STAGES = [
    ("raw_lines", "operators/raw_lines.duckdb.sql"),
    ("raw_targets", "operators/raw_targets.duckdb.sql"),
    ("line_measures", "operators/line_measures.duckdb.sql"),
    ("clean_sales", "operators/clean_sales.duckdb.sql"),
    ("clean_targets", "operators/clean_targets.duckdb.sql"),
    ("calendar_days", "operators/calendar_days.duckdb.sql"),
    ("dim_customer", "operators/dim_customer.duckdb.sql"),
    ("dim_product", "operators/dim_product.duckdb.sql"),
    ("dim_order", "operators/dim_order.duckdb.sql"),
    ("sales_fact", "operators/sales_fact.duckdb.sql"),
    ("monthly_performance", "operators/reports/monthly_performance.duckdb.sql"),
    ("product_performance", "operators/reports/product_performance.duckdb.sql"),
    ("customer_analysis", "operators/reports/customer_analysis.duckdb.sql"),
]


@cache
def stage_sql(name: str) -> str:
    path = dict(STAGES)[name]
    return (_ROOT / path).read_text().strip().rstrip(";")


def duckdb_query(final_select: str) -> str:
    """``final_select`` preceded by every stage as a named table expression."""
    ctes = ",\n".join(f"{name} AS (\n{stage_sql(name)}\n)" for name, _ in STAGES)
    return f"WITH {ctes}\n{final_select}"


MONTH_KEYS = "year, month, month_name, quarter, year_month, segment, region, country, zone, category, subcategory"
PRODUCT_KEYS = "product_id, product_name, category, subcategory"
CUSTOMER_KEYS = "customer_id, customer_name, segment, city, region, country, zone"
FILE_ROWS = "(SELECT DISTINCT ON (source_file, file_row_number) * FROM order_lines)"

# Exact half-away-from-zero rounding of N / D to hundredths, N and D integers.
def _hundredths(n: str, d: str, precision: int) -> str:
    return (f"CAST(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL({precision},2))")


_ATTAINMENT = _hundredths("CAST(l.sales * 100 AS HUGEINT) * 10000", "CAST(t.target * 100 AS HUGEINT)", 20)
_MONTH_ATTAINMENT = _hundredths("CAST(l.sales * 100 AS HUGEINT) * 10000", "CAST(t.month_target * 100 AS HUGEINT)", 20)

# Names of the 30 declared checks in the order of the quality report.
_CHECKS = """(VALUES
    ('raw_lines', 'line_id', 'not_null'), ('raw_lines', 'order_id', 'not_null'),
    ('raw_lines', 'order_date', 'not_null'), ('raw_lines', 'customer_id', 'not_null'),
    ('raw_lines', 'product_id', 'not_null'), ('raw_lines', 'sales', 'not_null'),
    ('raw_lines', 'quantity', 'not_null'), ('raw_targets', 'category', 'not_null'),
    ('raw_targets', 'target_date', 'not_null'), ('raw_targets', 'segment', 'not_null'),
    ('raw_targets', 'target', 'not_null'), ('dim_date', 'date_id', 'not_null'),
    ('dim_customer', 'customer_id', 'not_null'), ('dim_product', 'product_id', 'not_null'),
    ('dim_order', 'order_id', 'not_null'), ('sales_fact', 'sale_key', 'not_null'),
    ('sales_fact', 'date_key', 'not_null'), ('sales_fact', 'customer_id', 'not_null'),
    ('sales_fact', 'product_id', 'not_null'), ('sales_fact', 'sales', 'not_null'),
    ('sales_fact', 'quantity', 'not_null'),
    ('raw_lines', 'line_id', 'unique'), ('dim_date', 'date_id', 'unique'),
    ('dim_customer', 'customer_id', 'unique'), ('dim_product', 'product_id', 'unique'),
    ('dim_order', 'order_id', 'unique'), ('sales_fact', 'sale_key', 'unique'),
    ('sales_fact', 'date_key', 'relationships'), ('sales_fact', 'customer_id', 'relationships'),
    ('sales_fact', 'product_id', 'relationships')) AS d(table_name, column_name, "check")"""

# Final select of each query, over the stages above.
FINAL_SELECTS = {
    "clean_sales_business_columns": "SELECT * FROM clean_sales",
    "sales_fact_business_columns": "SELECT * FROM sales_fact",
    "normalize_text": f"""
        SELECT source_file, file_row_number, upper(trim(line_id)) AS line_id, upper(trim(order_id)) AS order_id,
               upper(trim(customer_id)) AS customer_id, upper(trim(product_id)) AS product_id,
               upper(trim(segment)) AS segment, trim(ship_mode) AS ship_mode, trim(customer_name) AS customer_name,
               trim(city) AS city, trim(region) AS region, trim(country) AS country, trim(zone) AS zone,
               trim(category) AS category, trim(subcategory) AS subcategory, trim(product_name) AS product_name
        FROM {FILE_ROWS}""",
    "valid_sales": f"""
        SELECT source_file, file_row_number, line_id,
               coalesce(order_date IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
                        AND product_id IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL
                        AND quantity > 0, false) AS is_valid
        FROM {FILE_ROWS}""",
    "shipping_delay": f"""
        SELECT source_file, file_row_number, CAST(datediff('day', order_date, ship_date) AS INTEGER) AS ship_days,
               coalesce(datediff('day', order_date, ship_date) < 0 OR datediff('day', order_date, ship_date) > 30,
                        false) AS is_abnormal_delay
        FROM {FILE_ROWS}""",
    "line_flags": f"""
        SELECT source_file, file_row_number, coalesce(profit < 0, false) AS is_loss,
               coalesce(discount >= 0.5, false) AS is_deep_discount, coalesce(discount > 0, false) AS has_discount
        FROM {FILE_ROWS}""",
    "high_water_filter": """
        SELECT * FROM order_lines
        WHERE delivered_at > coalesce((SELECT max(delivered_at) FROM order_lines
                                       WHERE delivered_at < TIMESTAMP '2014-01-01 00:00:00'),
                                      TIMESTAMP '0001-01-01 00:00:00')""",
    "date_spine": "SELECT date_day FROM calendar_days",
    "calendar_attributes": """
        SELECT date_day, year, month, quarter, day_of_month, day_of_year, week_of_year, year_month, year_quarter,
               month_name, month_label, quarter_label, weekday_name FROM calendar_days""",
    "calendar_flags": """
        SELECT date_day, weekday, is_weekend, is_workday, is_month_start, is_month_end FROM calendar_days""",
    "calendar_offsets": """
        SELECT date_day, prev_day, next_day, prev_week, prev_month, prev_year FROM calendar_days""",
    "calendar_sunday_zero": """
        SELECT date_day, CAST(dayofweek(date_day) AS INTEGER) AS weekday, dayofweek(date_day) IN (6, 7) AS is_weekend,
               dayofweek(date_day) BETWEEN 1 AND 5 AS is_workday FROM calendar_days""",
    "dim_customer_latest": f"""
        SELECT {CUSTOMER_KEYS} FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST,
                   line_id DESC NULLS LAST, source_file DESC NULLS LAST, file_row_number DESC NULLS LAST) AS rn
            FROM clean_sales) WHERE rn = 1""",
    "dim_product_latest": f"""
        SELECT {PRODUCT_KEYS} FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST,
                   line_id DESC NULLS LAST, source_file DESC NULLS LAST, file_row_number DESC NULLS LAST) AS rn
            FROM clean_sales) WHERE rn = 1""",
    "dim_order_latest": """
        SELECT order_id, order_date, ship_date, ship_mode, ship_days FROM (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST,
                   line_id DESC NULLS LAST, source_file DESC NULLS LAST, file_row_number DESC NULLS LAST) AS rn
            FROM clean_sales) WHERE rn = 1""",
    "target_lookup": """
        SELECT l.line_id, l.order_date, l.category, l.segment, l.sales, t.target
        FROM clean_sales l LEFT JOIN clean_targets t
          ON l.order_date = t.target_date AND l.category = t.category AND l.segment = t.segment""",
    "star_join": """
        SELECT f.sale_key, d.date_day, d.year, d.month, f.customer_id, c.segment, c.region, c.country, c.zone,
               f.order_id, o.ship_days, f.product_id, p.category, p.subcategory, f.sales
        FROM sales_fact f JOIN calendar_days d ON f.date_key = d.date_id
        JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_order o ON f.order_id = o.order_id
        JOIN dim_product p ON f.product_id = p.product_id""",
    "monthly_totals": f"""SELECT {MONTH_KEYS}, order_count, customer_count, revenue, total_profit, total_quantity,
        total_discount FROM monthly_performance""",
    "monthly_averages": f"""SELECT {MONTH_KEYS}, avg_line_sales, avg_unit_price, avg_discount, avg_margin_pct,
        avg_ship_days FROM monthly_performance""",
    "monthly_targets": f"""SELECT {MONTH_KEYS}, max_target, avg_attainment_pct, total_target_gap
        FROM monthly_performance""",
    "monthly_flag_counts": f"""SELECT {MONTH_KEYS}, loss_lines, deep_discount_lines, discounted_lines
        FROM monthly_performance""",
    "monthly_growth": f"SELECT {MONTH_KEYS}, revenue, prev_revenue, growth_pct FROM monthly_performance",
    "monthly_performance": "SELECT * FROM monthly_performance",
    "product_totals": f"""SELECT {PRODUCT_KEYS}, revenue, total_profit, total_quantity, order_count, customer_count
        FROM product_performance""",
    "product_margins": f"""SELECT {PRODUCT_KEYS}, avg_unit_price, avg_discount, avg_margin_pct, realized_margin_pct,
        revenue_per_order FROM product_performance""",
    "product_recent_sales": f"SELECT {PRODUCT_KEYS}, revenue_30d, profit_30d FROM product_performance",
    "product_activity": f"SELECT {PRODUCT_KEYS}, first_sale, last_sale, active_days FROM product_performance",
    "product_ranks": f"""SELECT {PRODUCT_KEYS}, revenue, total_profit, total_quantity, revenue_rank, profit_rank,
        quantity_rank FROM product_performance""",
    "product_revenue_share": f"SELECT {PRODUCT_KEYS}, revenue, revenue_share_pct FROM product_performance",
    "product_performance": "SELECT * FROM product_performance",
    "report_view": "SELECT product_id, revenue, revenue_rank FROM product_performance",
    "customer_rfm": f"""SELECT {CUSTOMER_KEYS}, recency_date, order_count, revenue, total_profit, total_quantity,
        product_count, avg_line_sales, avg_unit_price, avg_discount FROM customer_analysis""",
    "customer_ship_mode": f"SELECT {CUSTOMER_KEYS}, preferred_ship_mode FROM customer_analysis",
    "customer_lifetime": f"SELECT {CUSTOMER_KEYS}, first_order, last_order, lifetime_days FROM customer_analysis",
    "customer_recency": f"SELECT {CUSTOMER_KEYS}, recency_date, status FROM customer_analysis",
    "customer_value_tier": f"SELECT {CUSTOMER_KEYS}, revenue, p25, p50, p75, value_tier FROM customer_analysis",
    "customer_analysis": "SELECT * FROM customer_analysis",
    "customer_quartiles": """
        SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total AS DOUBLE), 0.5) AS p50,
               quantile_cont(CAST(total AS DOUBLE), 0.75) AS p75
        FROM (SELECT c.customer_id, sum(f.sales) AS total FROM sales_fact f
              JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.customer_id)""",
    "customer_status_by_month": """
        SELECT month_end, status, count(*) AS customers FROM (
            SELECT e.date_day AS month_end,
                   CASE WHEN datediff('day', max(f.date_key), e.date_day) <= 30 THEN 'Active'
                        WHEN datediff('day', max(f.date_key), e.date_day) <= 90 THEN 'At risk'
                        WHEN datediff('day', max(f.date_key), e.date_day) <= 180 THEN 'Dormant'
                        ELSE 'Lost' END AS status
            FROM calendar_days e JOIN sales_fact f ON f.date_key <= e.date_day
            WHERE e.is_month_end
            GROUP BY e.date_day, f.customer_id)
        GROUP BY month_end, status""",
    "rejected_lines": """
        SELECT line_id, source_file, file_row_number,
               CASE WHEN order_date IS NULL THEN 'no_order_date' WHEN order_id IS NULL THEN 'no_order_id'
                    WHEN customer_id IS NULL THEN 'no_customer' WHEN product_id IS NULL THEN 'no_product'
                    WHEN sales IS NULL THEN 'no_sales' WHEN quantity IS NULL OR quantity <= 0 THEN 'no_quantity'
                    ELSE 'outside_calendar' END AS reason
        FROM raw_lines
        WHERE order_date IS NULL OR order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
           OR sales IS NULL OR quantity IS NULL OR quantity <= 0
           OR order_date NOT BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'""",
    "load_audit_by_file": """
        SELECT r.source_file, r.delivered_at, r.received_rows, r.distinct_rows,
               coalesce(c.n, 0) AS current_rows, coalesce(k.n, 0) AS clean_rows
        FROM (SELECT source_file, max(delivered_at) AS delivered_at, count(*) AS received_rows,
                     count(DISTINCT file_row_number) AS distinct_rows FROM order_lines GROUP BY source_file) r
        LEFT JOIN (SELECT source_file, count(*) AS n FROM raw_lines GROUP BY source_file) c
               ON r.source_file = c.source_file
        LEFT JOIN (SELECT source_file, count(*) AS n FROM clean_sales GROUP BY source_file) k
               ON r.source_file = k.source_file""",
    "affected_months": """
        SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT source_file) AS files, count(*) AS rows,
               min(delivered_at) AS first_delivery
        FROM order_lines
        WHERE delivered_at > TIMESTAMP '2014-01-01 00:00:00' AND order_date IS NOT NULL
        GROUP BY 1""",
    "revenue_reconciliation": """
        SELECT object, rows, revenue,
               CAST(revenue - max(CASE WHEN object = 'sales_fact' THEN revenue END) OVER () AS DECIMAL(26,2))
                   AS difference
        FROM (
            SELECT 'clean_sales' AS object, count(*) AS rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(25,2)) AS revenue
            FROM clean_sales WHERE order_date BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'
            UNION ALL SELECT 'sales_fact', count(*), CAST(coalesce(sum(sales), 0) AS DECIMAL(25,2)) FROM sales_fact
            UNION ALL SELECT 'monthly_performance', count(*), CAST(coalesce(sum(revenue), 0) AS DECIMAL(25,2))
            FROM monthly_performance
            UNION ALL SELECT 'product_performance', count(*), CAST(coalesce(sum(revenue), 0) AS DECIMAL(25,2))
            FROM product_performance
            UNION ALL SELECT 'customer_analysis', count(*), CAST(coalesce(sum(revenue), 0) AS DECIMAL(25,2))
            FROM customer_analysis)""",
    "line_economics": f"""
        SELECT source_file, file_row_number,
            CASE WHEN quantity > 0 THEN {_hundredths("CAST(sales * 100 AS HUGEINT) * 100", "CAST(quantity * 100 AS HUGEINT)", 15)}
                 ELSE CAST(0 AS DECIMAL(15,2)) END AS unit_price,
            CAST(sales - profit AS DECIMAL(15,2)) AS cost,
            CASE WHEN sales > 0 THEN {_hundredths("CAST(profit * 100 AS HUGEINT) * 10000", "CAST(sales * 100 AS HUGEINT)", 15)}
                 ELSE CAST(0 AS DECIMAL(15,2)) END AS margin_pct,
            CASE WHEN discount > 0 AND discount <> 1
                 THEN {_hundredths("CAST(sales * 100 AS HUGEINT) * 10000", "10000 - CAST(discount * 10000 AS HUGEINT)", 15)}
                 WHEN discount > 0 THEN NULL
                 ELSE CAST(sales AS DECIMAL(15,2)) END AS gross_sales,
            CAST(CASE WHEN discount > 0 AND discount <> 1
                 THEN {_hundredths("CAST(sales * 100 AS HUGEINT) * 10000", "10000 - CAST(discount * 10000 AS HUGEINT)", 15)}
                 WHEN discount > 0 THEN NULL
                 ELSE CAST(sales AS DECIMAL(15,2)) END - sales AS DECIMAL(15,2)) AS discount_amount
        FROM {FILE_ROWS}""",
    "target_attainment": f"""
        SELECT l.line_id, l.sales, t.target,
               CASE WHEN t.target > 0 THEN {_ATTAINMENT} END AS attainment_pct,
               CAST(l.sales - t.target AS DECIMAL(16,2)) AS target_gap,
               t.target IS NULL AS has_no_target
        FROM clean_sales l LEFT JOIN clean_targets t
          ON l.order_date = t.target_date AND l.category = t.category AND l.segment = t.segment""",
    "targets_by_month": f"""
        SELECT l.line_id, l.order_date, l.category, l.segment, l.sales, t.month_target,
               CASE WHEN t.month_target > 0 THEN {_MONTH_ATTAINMENT} END AS attainment_pct,
               CAST(l.sales - t.month_target AS DECIMAL(26,2)) AS target_gap
        FROM clean_sales l
        LEFT JOIN (SELECT category, segment, year(target_date) AS y, month(target_date) AS m,
                          CAST(sum(target) AS DECIMAL(25,2)) AS month_target
                   FROM clean_targets GROUP BY ALL) t
          ON l.category = t.category AND l.segment = t.segment
         AND year(l.order_date) = t.y AND month(l.order_date) = t.m
        WHERE l.order_date BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'""",
    "target_coverage": f"""
        SELECT year, month, category, segment, lines, covered_lines, revenue, covered_revenue,
               {_hundredths("covered_lines * 10000", "lines", 5)} AS line_coverage_pct,
               CASE WHEN revenue <> 0 THEN {_hundredths("CAST(covered_revenue * 100 AS HUGEINT) * 10000",
                                                        "CAST(revenue * 100 AS HUGEINT)", 5)} END
                   AS revenue_coverage_pct
        FROM (
            SELECT CAST(year(l.order_date) AS INTEGER) AS year, CAST(month(l.order_date) AS INTEGER) AS month,
                   l.category, l.segment, count(*) AS lines, count(t.target_date) AS covered_lines,
                   CAST(sum(l.sales) AS DECIMAL(25,2)) AS revenue,
                   CAST(coalesce(sum(CASE WHEN t.target_date IS NOT NULL THEN l.sales END), 0) AS DECIMAL(25,2))
                       AS covered_revenue
            FROM clean_sales l
            LEFT JOIN (SELECT DISTINCT target_date, category, segment FROM clean_targets) t
              ON l.order_date = t.target_date AND l.category = t.category AND l.segment = t.segment
            WHERE l.order_date BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'
            GROUP BY ALL)""",
    "table_refresh": """
        SELECT line_id, order_id, customer_id, product_id, sales, source_file, file_row_number FROM clean_sales""",
    "mart_end_to_end": """
        SELECT 'load_order_lines' AS object, 'bronze' AS layer, count(*) AS row_count FROM raw_lines
        UNION ALL SELECT 'load_sales_targets', 'bronze', count(*) FROM raw_targets
        UNION ALL SELECT 'clean_sales', 'silver', count(*) FROM clean_sales
        UNION ALL SELECT 'clean_targets', 'silver', count(*) FROM clean_targets
        UNION ALL SELECT 'dim_date', 'gold', count(*) FROM calendar_days
        UNION ALL SELECT 'dim_customer', 'gold', count(*) FROM dim_customer
        UNION ALL SELECT 'dim_product', 'gold', count(*) FROM dim_product
        UNION ALL SELECT 'dim_order', 'gold', count(*) FROM dim_order
        UNION ALL SELECT 'sales_fact', 'gold', count(*) FROM sales_fact
        UNION ALL SELECT 'monthly_performance', 'analytics', count(*) FROM monthly_performance
        UNION ALL SELECT 'product_performance', 'analytics', count(*) FROM product_performance
        UNION ALL SELECT 'customer_analysis', 'analytics', count(*) FROM customer_analysis""",
    "check_not_null": """
        SELECT 'raw_lines' AS table_name, 'line_id' AS column_name, count(*) - count(line_id) AS failures FROM raw_lines
        UNION ALL SELECT 'raw_lines', 'order_id', count(*) - count(order_id) FROM raw_lines
        UNION ALL SELECT 'raw_lines', 'order_date', count(*) - count(order_date) FROM raw_lines
        UNION ALL SELECT 'raw_lines', 'customer_id', count(*) - count(customer_id) FROM raw_lines
        UNION ALL SELECT 'raw_lines', 'product_id', count(*) - count(product_id) FROM raw_lines
        UNION ALL SELECT 'raw_lines', 'sales', count(*) - count(sales) FROM raw_lines
        UNION ALL SELECT 'raw_lines', 'quantity', count(*) - count(quantity) FROM raw_lines
        UNION ALL SELECT 'raw_targets', 'category', count(*) - count(category) FROM raw_targets
        UNION ALL SELECT 'raw_targets', 'target_date', count(*) - count(target_date) FROM raw_targets
        UNION ALL SELECT 'raw_targets', 'segment', count(*) - count(segment) FROM raw_targets
        UNION ALL SELECT 'raw_targets', 'target', count(*) - count(target) FROM raw_targets
        UNION ALL SELECT 'dim_date', 'date_id', count(*) - count(date_id) FROM calendar_days
        UNION ALL SELECT 'dim_customer', 'customer_id', count(*) - count(customer_id) FROM dim_customer
        UNION ALL SELECT 'dim_product', 'product_id', count(*) - count(product_id) FROM dim_product
        UNION ALL SELECT 'dim_order', 'order_id', count(*) - count(order_id) FROM dim_order
        UNION ALL SELECT 'sales_fact', 'sale_key', count(*) - count(sale_key) FROM sales_fact
        UNION ALL SELECT 'sales_fact', 'date_key', count(*) - count(date_key) FROM sales_fact
        UNION ALL SELECT 'sales_fact', 'customer_id', count(*) - count(customer_id) FROM sales_fact
        UNION ALL SELECT 'sales_fact', 'product_id', count(*) - count(product_id) FROM sales_fact
        UNION ALL SELECT 'sales_fact', 'sales', count(*) - count(sales) FROM sales_fact
        UNION ALL SELECT 'sales_fact', 'quantity', count(*) - count(quantity) FROM sales_fact""",
    "check_unique": """
        SELECT 'raw_lines' AS table_name, 'line_id' AS column_name, CAST(line_id AS VARCHAR) AS value,
               count(*) AS occurrences FROM raw_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1
        UNION ALL SELECT 'dim_date', 'date_id', CAST(date_id AS VARCHAR), count(*) FROM calendar_days
            GROUP BY date_id HAVING count(*) > 1
        UNION ALL SELECT 'dim_customer', 'customer_id', customer_id, count(*) FROM dim_customer
            WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
        UNION ALL SELECT 'dim_product', 'product_id', product_id, count(*) FROM dim_product
            WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
        UNION ALL SELECT 'dim_order', 'order_id', order_id, count(*) FROM dim_order
            WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
        UNION ALL SELECT 'sales_fact', 'sale_key', sale_key, count(*) FROM sales_fact
            WHERE sale_key IS NOT NULL GROUP BY sale_key HAVING count(*) > 1""",
    "check_relationships": """
        SELECT 'sales_fact' AS table_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value,
               count(*) AS orphan_rows FROM sales_fact
        WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_id FROM calendar_days WHERE date_id IS NOT NULL)
        GROUP BY date_key
        UNION ALL SELECT 'sales_fact', 'customer_id', customer_id, count(*) FROM sales_fact
        WHERE customer_id IS NOT NULL
          AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
        GROUP BY customer_id
        UNION ALL SELECT 'sales_fact', 'product_id', product_id, count(*) FROM sales_fact
        WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
        GROUP BY product_id""",
}

_FOUND = f"""
    SELECT table_name, column_name, 'not_null' AS "check", failures FROM ({FINAL_SELECTS["check_not_null"]})
    UNION ALL SELECT table_name, column_name, 'unique', count(*) FROM ({FINAL_SELECTS["check_unique"]})
        GROUP BY table_name, column_name
    UNION ALL SELECT table_name, column_name, 'relationships', sum(orphan_rows)
        FROM ({FINAL_SELECTS["check_relationships"]}) GROUP BY table_name, column_name"""

FINAL_SELECTS["quality_report"] = f"""
    SELECT d.table_name, d.column_name, d."check", CAST(coalesce(f.failures, 0) AS BIGINT) AS failures,
           coalesce(f.failures, 0) = 0 AS passed
    FROM {_CHECKS}
    LEFT JOIN ({_FOUND}) f
      ON d.table_name = f.table_name AND d.column_name = f.column_name AND d."check" = f."check"
"""
FINAL_SELECTS["stored_failures"] = f"""
    SELECT table_name, column_name, "check", failures AS stored_rows
    FROM ({FINAL_SELECTS["quality_report"]}) WHERE NOT passed"""

_IN_CALENDAR = "order_date BETWEEN DATE '2012-01-01' AND DATE '2015-12-31'"

FINAL_SELECTS["order_line_history"] = f"""
    SELECT * EXCLUDE (delivered_at, rn), delivered_at AS valid_from,
           CASE WHEN line_id IS NOT NULL THEN lead(delivered_at) OVER (PARTITION BY line_id ORDER BY delivered_at) END AS valid_to
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id, delivered_at ORDER BY source_file DESC, file_row_number DESC) AS rn
          FROM {FILE_ROWS})
    WHERE line_id IS NULL OR rn = 1"""

_REPORTED_MONTHS = """(
    SELECT d.month, min(struct_pack(at := run_at, id := run_id)) AS run
    FROM (SELECT unnest(generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2015-12-01', INTERVAL 1 MONTH)) AS month) d
    LEFT JOIN build_runs ON run_at >= d.month + INTERVAL 1 MONTH GROUP BY d.month)"""
FINAL_SELECTS["revenue_restatements"] = f"""
    SELECT *, CASE WHEN first_revenue > 0 THEN {_hundredths(
        "CAST(revenue_change * 100 AS HUGEINT) * 10000", "CAST(first_revenue * 100 AS HUGEINT)", 20)} END AS change_pct
    FROM (
        SELECT strftime(m.month, '%Y-%m') AS year_month, m.run.id AS first_run_id,
               CASE WHEN m.run.id IS NOT NULL THEN coalesce(f.n, 0) END AS first_lines,
               CASE WHEN m.run.id IS NOT NULL THEN CAST(coalesce(f.s, 0) AS DECIMAL(25,2)) END AS first_revenue,
               coalesce(c.n, 0) AS current_lines, CAST(coalesce(c.s, 0) AS DECIMAL(25,2)) AS current_revenue,
               current_revenue - first_revenue AS revenue_change
        FROM {_REPORTED_MONTHS} m
        LEFT JOIN (
            SELECT month, count(*) AS n, sum(sales) AS s
            FROM (SELECT m.month, o.*, row_number() OVER (PARTITION BY m.month, line_id
                         ORDER BY delivered_at DESC, source_file DESC, file_row_number DESC) AS rn
                  FROM order_lines o JOIN {_REPORTED_MONTHS} m ON o.delivered_at <= m.run.at)
            WHERE (line_id IS NULL OR rn = 1) AND date_trunc('month', order_date) = month AND order_id IS NOT NULL
              AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL AND quantity > 0
            GROUP BY month) f ON f.month = m.month
        LEFT JOIN (SELECT date_trunc('month', order_date) AS month, count(*) AS n, sum(sales) AS s FROM clean_sales GROUP BY 1) c
          ON c.month = m.month)"""

FINAL_SELECTS["target_achievement"] = f"""
    SELECT coalesce(s.year_month, t.year_month) AS year_month, coalesce(s.category, t.category) AS category,
           coalesce(s.segment, t.segment) AS segment, CAST(coalesce(s.revenue, 0) AS DECIMAL(25,2)) AS revenue, t.target,
           coalesce(t.target_days, 0) AS target_days,
           CASE WHEN t.target > 0 THEN {_hundredths(
               "CAST(coalesce(s.revenue, 0) * 100 AS HUGEINT) * 10000", "CAST(t.target * 100 AS HUGEINT)", 20)} END AS attainment_pct,
           CAST(coalesce(s.revenue, 0) - t.target AS DECIMAL(26,2)) AS target_gap
    FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, category, segment, sum(sales) AS revenue
          FROM clean_sales WHERE {_IN_CALENDAR} GROUP BY ALL) s
    FULL JOIN (
        SELECT strftime(target_date, '%Y-%m') AS year_month, category, segment,
               CAST(sum(target) AS DECIMAL(25,2)) AS target, count(*) AS target_days
        FROM (SELECT trim(category) AS category, upper(trim(segment)) AS segment, target_date, target,
                     row_number() OVER (PARTITION BY trim(category), upper(trim(segment)), target_date
                                        ORDER BY delivered_at DESC, source_file DESC, file_row_number DESC) AS rn
              FROM sales_targets WHERE category IS NOT NULL AND segment IS NOT NULL
                AND target_date BETWEEN DATE '2012-01-01' AND DATE '2015-12-31')
        WHERE rn = 1 AND target > 0 GROUP BY ALL) t
      ON s.year_month = t.year_month AND s.category = t.category AND s.segment = t.segment"""

_BASKETS = f"(SELECT DISTINCT order_id, product_id FROM clean_sales WHERE {_IN_CALENDAR})"
FINAL_SELECTS["products_bought_together"] = f"""
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
           any_value(m.n) AS orders_a, any_value(k.n) AS orders_b,
           CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM {_BASKETS})
               / (CAST(any_value(m.n) AS DOUBLE) * any_value(k.n)) AS lift
    FROM {_BASKETS} a JOIN {_BASKETS} b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN (SELECT product_id, count(*) AS n FROM {_BASKETS} GROUP BY 1) m ON m.product_id = a.product_id
    JOIN (SELECT product_id, count(*) AS n FROM {_BASKETS} GROUP BY 1) k ON k.product_id = b.product_id
    GROUP BY 1, 2"""

_SCORES = f"""(
    SELECT year, month, segment, zone, category, grouping(month) = 1 AS all_months, grouping(segment) = 1 AS all_segments,
           grouping(zone) = 1 AS all_zones, grouping(category) = 1 AS all_categories,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           CAST(sum(sales) AS DECIMAL(25,2)) AS revenue, CAST(sum(profit) AS DECIMAL(25,2)) AS profit
    FROM clean_sales WHERE {_IN_CALENDAR} GROUP BY year, CUBE (month, segment, zone, category))"""
FINAL_SELECTS["sales_scorecard"] = f"""
    SELECT n.*, p.revenue AS prev_revenue, CASE WHEN p.revenue > 0 THEN {_hundredths(
        "CAST((n.revenue - p.revenue) * 100 AS HUGEINT) * 10000", "CAST(p.revenue * 100 AS HUGEINT)", 20)} END AS growth_pct
    FROM {_SCORES} n LEFT JOIN {_SCORES} p
      ON p.year = n.year - 1 AND p.all_months = n.all_months AND p.all_segments = n.all_segments AND p.all_zones = n.all_zones
     AND p.all_categories = n.all_categories AND p.month IS NOT DISTINCT FROM n.month
     AND p.segment IS NOT DISTINCT FROM n.segment AND p.zone IS NOT DISTINCT FROM n.zone
     AND p.category IS NOT DISTINCT FROM n.category"""

_YEARS = f"""(
    SELECT product_id, year(order_date) AS year, CAST(sum(sales) * 100 AS HUGEINT) AS s, CAST(sum(quantity) * 100 AS HUGEINT) AS q,
           CAST(coalesce(sum(gross_sales - sales), 0) * 100 AS HUGEINT) AS d
    FROM clean_sales WHERE {_IN_CALENDAR} GROUP BY 1, 2)"""
_VOLUME = _hundredths("e.s * (n.q - e.q)", "e.q", 26)
_DISCOUNT = _hundredths("(e.d * n.q - n.d * e.q)", "e.q", 26)
FINAL_SELECTS["revenue_bridge"] = f"""
    SELECT CAST(year AS INTEGER) AS year, category, CAST(coalesce(sum(s0), 0) AS DECIMAL(25,2)) AS prev_revenue,
           CAST(coalesce(sum(volume), 0) AS DECIMAL(26,2)) AS volume_effect,
           CAST(coalesce(sum(s1 - s0 - volume - discount), 0) AS DECIMAL(26,2)) AS price_effect,
           CAST(coalesce(sum(discount), 0) AS DECIMAL(26,2)) AS discount_effect,
           CAST(coalesce(sum(s1) FILTER (s0 IS NULL), 0) AS DECIMAL(26,2)) AS new_products,
           CAST(-coalesce(sum(s0) FILTER (s1 IS NULL), 0) AS DECIMAL(26,2)) AS dropped_products,
           CAST(coalesce(sum(s1), 0) AS DECIMAL(25,2)) AS revenue
    FROM (
        SELECT coalesce(n.product_id, e.product_id) AS product_id, coalesce(n.year, e.year + 1) AS year,
               CAST(e.s AS DECIMAL(24,0)) * 0.01 AS s0, CAST(n.s AS DECIMAL(24,0)) * 0.01 AS s1,
               CASE WHEN n.s IS NOT NULL AND e.s IS NOT NULL THEN {_VOLUME} END AS volume,
               CASE WHEN n.s IS NOT NULL AND e.s IS NOT NULL THEN {_DISCOUNT} END AS discount
        FROM {_YEARS} n FULL JOIN {_YEARS} e ON e.product_id = n.product_id AND e.year = n.year - 1)
    LEFT JOIN ({FINAL_SELECTS["dim_product_latest"]}) USING (product_id)
    WHERE year BETWEEN 2013 AND 2015 GROUP BY year, category"""

_LIKENESS = f"""(
    SELECT a.product_id, b.product_id AS other, count(*) / sqrt(CAST(any_value(m.n) AS DOUBLE) * any_value(k.n)) AS likeness
    FROM {_BASKETS} a JOIN {_BASKETS} b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    JOIN (SELECT product_id, count(*) AS n FROM {_BASKETS} GROUP BY 1) m ON m.product_id = a.product_id
    JOIN (SELECT product_id, count(*) AS n FROM {_BASKETS} GROUP BY 1) k ON k.product_id = b.product_id
    GROUP BY 1, 2)"""
_BOUGHT = f"(SELECT DISTINCT customer_id, product_id FROM clean_sales WHERE {_IN_CALENDAR})"
FINAL_SELECTS["product_recommendations"] = f"""
    SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM (
            SELECT h.customer_id, l.other AS product_id, sum(l.likeness) AS score
            FROM {_BOUGHT} h JOIN {_LIKENESS} l ON l.product_id = h.product_id
            WHERE NOT EXISTS (SELECT 1 FROM {_BOUGHT} x WHERE x.customer_id = h.customer_id AND x.product_id = l.other)
            GROUP BY 1, 2)) WHERE rank <= 10"""


def query(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    return duckdb_query(FINAL_SELECTS[name])
