-- uses: energy_lines, consumption_lines, council_placements
WITH tariffs AS (
    SELECT meter_id, first(tariff ORDER BY end_date DESC, tariff NULLS LAST) AS tariff
    FROM energy_lines
    WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-02-10'
    GROUP BY meter_id
), used AS (
    SELECT the_month, meter_id, sum(volume) AS kwh
    FROM consumption_lines
    WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-02-28'
    GROUP BY the_month, meter_id
)
SELECT the_month, region_id, customer_class,
       CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh, count(*) AS meter_count
FROM used
JOIN tariffs t USING (meter_id)
JOIN council_placements USING (meter_id)
JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff AND customer_class IS NOT NULL
GROUP BY the_month, region_id, customer_class
