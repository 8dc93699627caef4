-- uses: multi_year_consumption, report_months
WITH sums AS (
    SELECT region_id, m.the_month,
           coalesce(sum(kwh) FILTER (s.the_month = m.the_month), 0) AS now,
           coalesce(sum(kwh) FILTER (s.the_month = m.the_month - INTERVAL 12 MONTH), 0) AS earlier,
           coalesce(sum(kwh) FILTER (s.the_month BETWEEN m.the_month - INTERVAL 11 MONTH AND m.the_month), 0) AS rolling
    FROM multi_year_consumption s JOIN report_months m ON s.period_start <= m.the_month
    GROUP BY region_id, m.the_month
)
SELECT region_id, the_month, CAST(now AS DECIMAL(28, 3)) AS kwh, CAST(earlier AS DECIMAL(28, 3)) AS prior_year_kwh,
       CASE WHEN earlier > 0 THEN CAST(now - earlier AS DOUBLE) / CAST(earlier AS DOUBLE) END AS change_ratio,
       CAST(rolling AS DECIMAL(28, 3)) AS rolling_12_kwh
FROM sums
