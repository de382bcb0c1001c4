-- DuckDB: the raw target table from delivered sales_targets rows (latest
-- delivery per exact key, every row with a NULL key part kept).
SELECT category, target_date, segment, target, source_file, file_row_number
FROM (
    SELECT *, row_number() OVER (PARTITION BY category, target_date, segment
                                 ORDER BY delivered_at DESC, source_file DESC, file_row_number DESC) AS rn
    FROM sales_targets
    WHERE category IS NOT NULL AND target_date IS NOT NULL AND segment IS NOT NULL
)
WHERE rn = 1
UNION ALL
SELECT category, target_date, segment, target, source_file, file_row_number
FROM sales_targets
WHERE category IS NULL OR target_date IS NULL OR segment IS NULL
