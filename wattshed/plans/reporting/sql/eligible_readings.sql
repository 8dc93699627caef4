-- uses: dated_reads, solar_eligible_meter_months
SELECT meter_id, read_at, export_wh, received_at
FROM dated_reads SEMI JOIN solar_eligible_meter_months USING (the_month, meter_id)
