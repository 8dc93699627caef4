-- uses: energy_lines, meter_monthly_consumption, council_placements, lga_consumption
WITH tariffs AS (
    SELECT the_month, meter_id, first(tariff ORDER BY end_date DESC, tariff NULLS LAST) AS tariff
    FROM energy_lines
    GROUP BY the_month, meter_id
), monthly AS (
    SELECT the_month, region_id, customer_class, sum(kwh) AS kwh, count(*) AS meter_count
    FROM meter_monthly_consumption
    JOIN tariffs t USING (the_month, meter_id)
    JOIN council_placements USING (meter_id)
    JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff AND customer_class IS NOT NULL
    GROUP BY the_month, region_id, customer_class
)
SELECT the_month, region_id, customer_class, CAST(coalesce(m.kwh, 0) AS DECIMAL(28, 3)) AS kwh,
       coalesce(m.meter_count, 0) AS meter_count, CAST(coalesce(y.kwh, 0) AS DECIMAL(28, 3)) AS year_class_kwh
FROM monthly m FULL JOIN lga_consumption y USING (the_month, region_id, customer_class)
