-- uses: dated_reads, solar_eligible_meter_months, meter_councils
SELECT region_id, the_month, slot, CAST(sum(kwh) AS DECIMAL(28, 3)) AS kwh,
       count(DISTINCT (meter_id, read_date)) AS meter_days, 2 * CAST(sum(kwh) AS DOUBLE) / meter_days AS mean_kw
FROM dated_reads JOIN solar_eligible_meter_months USING (the_month, meter_id) JOIN meter_councils USING (meter_id)
WHERE export_wh >= 0
GROUP BY region_id, the_month, slot
