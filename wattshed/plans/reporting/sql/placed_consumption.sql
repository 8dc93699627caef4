-- uses: meter_monthly_consumption, dimension_copies
SELECT meter_id, the_month, kwh, customer_class, region_id, copies
FROM meter_monthly_consumption LEFT JOIN dimension_copies USING (meter_id)
