-- DuckDB: the sales fact from clean_sales, clean_targets and calendar_days,
-- one row per distinct business row (audit times left out).
SELECT DISTINCT
    md5(l.line_id) AS sale_key, l.order_date AS date_key, l.customer_id, l.product_id, l.order_id,
    l.sales, l.quantity, l.profit, l.cost, l.gross_sales,
    CAST(l.gross_sales - l.sales AS DECIMAL(15,2)) AS discount_amount,
    l.unit_price, l.discount, l.margin_pct, t.target,
    CASE WHEN t.target > 0 THEN
        CAST(CAST(sign(CAST(l.sales * 100 AS HUGEINT)) *
                  ((2 * abs(CAST(l.sales * 100 AS HUGEINT) * 10000) + CAST(t.target * 100 AS HUGEINT))
                   // (2 * CAST(t.target * 100 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2))
    END AS attainment_pct,
    CAST(l.sales - t.target AS DECIMAL(16,2)) AS target_gap,
    l.is_loss, l.is_deep_discount, l.is_abnormal_delay,
    t.target IS NULL AS has_no_target,
    coalesce(l.discount > 0, false) AS has_discount
FROM clean_sales l
JOIN calendar_days d ON l.order_date = d.date_id
LEFT JOIN clean_targets t
  ON l.order_date = t.target_date AND l.category = t.category AND l.segment = t.segment
