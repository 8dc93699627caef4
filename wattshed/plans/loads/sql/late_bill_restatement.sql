-- uses: energy_lines, report_months, council_placements, lga_consumption
WITH early AS (
    SELECT * FROM energy_lines JOIN report_months USING (the_month) WHERE posted_at < TIMESTAMP '2023-07-08 00:00:00'
), tariffs AS (
    SELECT meter_id, first(tariff ORDER BY end_date DESC, tariff NULLS LAST) AS tariff FROM early GROUP BY meter_id
), used AS (
    SELECT the_month, meter_id, sum(volume) AS kwh
    FROM early
    WHERE time_block NOT IN ('PFI', 'GOP', 'GPK')
    GROUP BY the_month, meter_id
), first_issue AS (
    SELECT the_month, region_id, customer_class,
           CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS old_kwh, count(*) AS old_count
    FROM used
    JOIN tariffs t USING (meter_id)
    JOIN council_placements USING (meter_id)
    JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff AND customer_class IS NOT NULL
    GROUP BY the_month, region_id, customer_class
)
SELECT the_month, region_id, customer_class,
       CASE WHEN old_count IS NULL THEN 'insert'
            WHEN meter_count IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_kwh, kwh AS new_kwh, old_count, meter_count AS new_count
FROM first_issue FULL JOIN lga_consumption USING (the_month, region_id, customer_class)
WHERE old_kwh IS DISTINCT FROM kwh OR old_count IS DISTINCT FROM meter_count
