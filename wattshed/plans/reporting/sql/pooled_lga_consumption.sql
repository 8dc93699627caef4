-- uses: lga_consumption
SELECT the_month, region_id, customer_class, CAST(sum(kwh) AS DECIMAL(28, 3)) AS kwh,
       CAST(sum(meter_count) AS BIGINT) AS meter_count, sum(meter_count) < 10 AS below_threshold
FROM (SELECT * REPLACE (CASE WHEN meter_count < 10 THEN 'Other' ELSE region_id END AS region_id) FROM lga_consumption)
GROUP BY the_month, region_id, customer_class
