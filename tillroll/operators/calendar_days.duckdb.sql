-- DuckDB: the calendar from 2012-01-01 to 2015-12-31 with its attributes.
SELECT
    d AS date_id, d AS date_day, CAST(year(d) AS INTEGER) AS year, strftime(d, '%Y-%m') AS year_month,
    strftime(d, '%Y') || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
    CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
    strftime(d, '%m') || '-' || strftime(d, '%b') AS month_label,
    CAST(quarter(d) AS INTEGER) AS quarter, 'T' || CAST(quarter(d) AS VARCHAR) AS quarter_label,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(weekofyear(d) AS INTEGER) AS week,
    CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
    CAST(isodow(d) AS INTEGER) AS weekday, strftime(d, '%a') AS weekday_name,
    isodow(d) IN (6, 7) AS is_weekend, isodow(d) BETWEEN 1 AND 5 AS is_workday,
    day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
    CAST(d - 1 AS DATE) AS prev_day, CAST(d + 1 AS DATE) AS next_day, CAST(d - 7 AS DATE) AS prev_week,
    CAST(d - INTERVAL 1 MONTH AS DATE) AS prev_month, CAST(d - INTERVAL 1 YEAR AS DATE) AS prev_year
FROM (SELECT CAST(unnest(generate_series(DATE '2012-01-01', DATE '2015-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
