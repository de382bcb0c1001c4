-- Product performance: one row per product attribute combination.
-- Placeholders: {product_figures} and {product_ranks}, the stored rankings.
SELECT
    f.product_id, f.product_name, f.category, f.subcategory,
    f.revenue, f.total_profit, f.total_quantity, f.order_count, f.customer_count,
    f.avg_unit_price, f.avg_discount, f.avg_margin_pct, f.realized_margin_pct, f.revenue_per_order,
    r.revenue_rank, r.profit_rank, r.quantity_rank, f.revenue_share_pct,
    f.revenue_30d, f.profit_30d, f.first_sale, f.last_sale, f.active_days
FROM {product_figures} f
LEFT JOIN {product_ranks} r
  ON f.product_id = r.product_id AND f.product_name <=> r.product_name
  AND f.category <=> r.category AND f.subcategory <=> r.subcategory
