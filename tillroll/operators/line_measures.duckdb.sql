-- DuckDB: per-line derived measures of raw_lines rows, ratios computed in
-- exact integer hundredths and rounded half away from zero.
SELECT *,
    CASE WHEN quantity > 0 THEN
        CAST(CAST(sign(s_c) * sign(q_c) * ((2 * abs(s_c * 100) + abs(q_c)) // (2 * abs(q_c)))
                  AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
    ELSE CAST(0 AS DECIMAL(15,2)) END AS unit_price,
    CAST(sales - profit AS DECIMAL(15,2)) AS cost,
    CASE WHEN sales <= 0 THEN CAST(0 AS DECIMAL(15,2))
         WHEN sales > 0 THEN
        CAST(CAST(sign(p_c) * ((2 * abs(p_c * 10000) + s_c) // (2 * s_c)) AS DECIMAL(18,0)) * 0.01
             AS DECIMAL(15,2))
    END AS margin_pct,
    CASE WHEN discount > 0 AND discount = 1 THEN NULL
         WHEN discount > 0 THEN
        CAST(CAST(sign(s_c) * sign(10000 - d_c) * ((2 * abs(s_c * 10000) + abs(10000 - d_c)) // (2 * abs(10000 - d_c)))
                  AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))
         ELSE CAST(sales AS DECIMAL(15,2)) END AS gross_sales
FROM (
    SELECT *,
        CAST(sales * 100 AS HUGEINT) AS s_c,
        CAST(quantity * 100 AS HUGEINT) AS q_c,
        CAST(profit * 100 AS HUGEINT) AS p_c,
        CAST(discount * 10000 AS HUGEINT) AS d_c
    FROM raw_lines
)
