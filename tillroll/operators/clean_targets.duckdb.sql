-- DuckDB: clean targets from raw_targets.
SELECT trim(category) AS category, upper(trim(segment)) AS segment, target_date, target,
       false AS is_invalid_target, source_file, file_row_number
FROM raw_targets
WHERE category IS NOT NULL AND target_date IS NOT NULL AND segment IS NOT NULL AND target > 0
