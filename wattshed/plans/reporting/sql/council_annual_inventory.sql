-- uses: lga_report_run
WITH sums AS (
    SELECT region_id,
           sum(kwh) FILTER (customer_class = 'Residential') AS residential_kwh,
           sum(kwh) FILTER (customer_class = 'Commercial') AS commercial_kwh,
           sum(kwh) FILTER (customer_class = 'Industrial') AS industrial_kwh,
           sum(kwh) FILTER (customer_class NOT IN ('Residential', 'Commercial', 'Industrial')) AS other_kwh,
           sum(kwh) FILTER (measure = 'consumption') AS total_kwh,
           sum(kwh) FILTER (measure = 'solar') AS solar_kwh_export
    FROM lga_report_run
    GROUP BY region_id
)
SELECT region_id, CAST(coalesce(COLUMNS('.*kwh.*'), 0) AS DECIMAL(28, 3)),
       CAST(coalesce(total_kwh, 0) AS DOUBLE) * 0.8 / 1000 AS tonnes_co2e
FROM sums
