-- uses: lga_entries
WITH by_grain AS (
    SELECT 'month' AS grain, the_month AS period_start, * FROM lga_entries
    UNION ALL
    SELECT 'quarter', CAST(date_trunc('quarter', the_month) AS DATE), * FROM lga_entries
    UNION ALL
    SELECT 'year', DATE '2022-07-01', * FROM lga_entries
)
SELECT grain, period_start, region_id, customer_class, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh,
       count(*) AS meter_months, count(DISTINCT meter_id) AS distinct_meters
FROM by_grain
GROUP BY grain, period_start, CUBE (region_id, customer_class)
