-- uses: report_months, meter_monthly_consumption, meter_latest_tariff, point_regions
WITH places AS (
    SELECT DISTINCT the_month, meter_id, lon, lat
    FROM meter_locations JOIN report_months ON effective_on <= month_end AND expires_on >= month_end
)
SELECT the_month, region_id, customer_class,
       CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh, count(*) AS meter_count
FROM meter_monthly_consumption
JOIN places USING (the_month, meter_id)
JOIN point_regions USING (lon, lat)
JOIN meter_latest_tariff t USING (meter_id)
JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff
WHERE layer = 'lga' AND region_id IS NOT NULL AND customer_class IS NOT NULL
GROUP BY the_month, region_id, customer_class
