-- uses: meter_monthly_consumption, meter_postcode_dimension
SELECT the_month, region_id, customer_class, meter_id, kwh
FROM meter_monthly_consumption JOIN meter_postcode_dimension USING (meter_id)
WHERE region_id IS NOT NULL AND customer_class IS NOT NULL
