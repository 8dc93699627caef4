-- uses: dated_reads, solar_eligible_meter_months
SELECT the_month, meter_id, CAST(sum(kwh) AS DECIMAL(28, 3)) AS solar_kwh_export
FROM dated_reads JOIN solar_eligible_meter_months USING (the_month, meter_id)
WHERE export_wh > 0 AND read_at <= last_day(read_at) + TIME '23:59:00'
GROUP BY the_month, meter_id
