-- uses: lga_report_run, postcode_report_run
WITH renamed AS (
    SELECT * REPLACE (CASE WHEN meter_count < 10 THEN 'Other' ELSE region_id END AS region_id)
    FROM (SELECT 'lga' AS layer, * FROM lga_report_run UNION ALL SELECT 'postcode', * FROM postcode_report_run)
)
SELECT layer, measure, the_month, region_id, customer_class, CAST(sum(kwh) AS DECIMAL(28, 3)) AS kwh,
       CAST(sum(meter_count) AS BIGINT) AS meter_count, sum(meter_count) < 10 AS below_threshold
FROM renamed
GROUP BY layer, measure, the_month, region_id, customer_class
