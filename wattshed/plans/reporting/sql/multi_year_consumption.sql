-- uses: energy_lines, consumption_lines, council_placements
WITH periods(period_start, period_end) AS (
    VALUES (DATE '2021-07-01', DATE '2022-06-30'), (DATE '2022-07-01', DATE '2023-06-30')
), tariffs AS (
    SELECT period_start, meter_id, first(tariff ORDER BY end_date DESC, tariff NULLS LAST) AS tariff
    FROM energy_lines JOIN periods ON end_date BETWEEN period_start AND period_end
    GROUP BY period_start, meter_id
), used AS (
    SELECT period_start, the_month, meter_id, sum(volume) AS kwh
    FROM consumption_lines JOIN periods ON end_date BETWEEN period_start AND period_end
    GROUP BY period_start, the_month, meter_id
)
SELECT period_start, the_month, region_id, customer_class,
       CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh, count(*) AS meter_count
FROM used
JOIN tariffs t USING (period_start, meter_id)
JOIN council_placements USING (meter_id)
JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff AND customer_class IS NOT NULL
GROUP BY period_start, the_month, region_id, customer_class
