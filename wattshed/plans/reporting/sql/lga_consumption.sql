-- uses: lga_entries
SELECT the_month, region_id, customer_class,
       CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh, count(*) AS meter_count
FROM lga_entries
GROUP BY the_month, region_id, customer_class
