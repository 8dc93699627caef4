-- uses: meter_monthly_consumption
SELECT meter_id, sum(kwh) AS kwh FROM meter_monthly_consumption GROUP BY meter_id
