-- Customer report: one row per customer attribute combination.
-- Placeholders: {customer_figures} and {customer_quartiles}, the stored row of revenue quartiles.
SELECT f.*, q.p75, q.p50, q.p25,
    CASE
        WHEN f.revenue >= q.p75 THEN 'VIP'
        WHEN f.revenue >= q.p50 THEN 'Important'
        WHEN f.revenue >= q.p25 THEN 'Standard'
        ELSE 'Occasional'
    END AS value_tier
FROM {customer_figures} f
CROSS JOIN (SELECT MAX(p25) AS p25, MAX(p50) AS p50, MAX(p75) AS p75 FROM {customer_quartiles}) q
