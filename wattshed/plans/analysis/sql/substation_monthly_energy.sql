-- uses: meter_monthly_consumption, meter_monthly_export, meter_substations
SELECT substation_id, the_month, count(c.meter_id) AS billed_meters, count(e.meter_id) AS exporting_meters,
       CAST(coalesce(sum(c.kwh), 0) AS DECIMAL(28, 3)) AS kwh,
       CAST(coalesce(sum(e.solar_kwh_export), 0) AS DECIMAL(28, 3)) AS solar_kwh_export,
       CAST(sum(coalesce(c.kwh, 0) - coalesce(e.solar_kwh_export, 0)) AS DECIMAL(28, 3)) AS net_kwh
FROM meter_monthly_consumption c
FULL JOIN meter_monthly_export e USING (the_month, meter_id)
JOIN meter_substations USING (meter_id)
GROUP BY substation_id, the_month
