-- uses: meter_monthly_export, dimension_copies
SELECT meter_id, the_month, solar_kwh_export, customer_class, region_id, copies
FROM meter_monthly_export LEFT JOIN dimension_copies USING (meter_id)
