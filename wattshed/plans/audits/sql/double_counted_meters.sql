-- uses: meter_latest_tariff, council_placements, dimension_counts, meter_year_consumption
SELECT meter_id,
       (SELECT count(customer_class) FROM tariff_classes c WHERE c.tariff IS NOT DISTINCT FROM t.tariff) AS class_rows,
       (SELECT count(*) FROM council_placements p WHERE p.meter_id = t.meter_id) AS placements,
       complete AS copies,
       CAST(coalesce(kwh, 0) AS DECIMAL(28, 3)) AS kwh,
       CAST(coalesce(kwh, 0) * (complete - 1) AS DECIMAL(28, 3)) AS excess_kwh
FROM meter_latest_tariff t JOIN dimension_counts USING (meter_id) LEFT JOIN meter_year_consumption USING (meter_id)
WHERE complete > 1
