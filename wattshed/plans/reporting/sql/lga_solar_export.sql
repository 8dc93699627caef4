-- uses: meter_monthly_export, meter_lga_dimension
SELECT the_month, region_id,
       CAST(sum(solar_kwh_export) AS DECIMAL(28, 3)) AS solar_kwh_export, count(*) AS meter_count
FROM meter_monthly_export JOIN meter_lga_dimension USING (meter_id)
WHERE region_id IS NOT NULL
GROUP BY the_month, region_id
