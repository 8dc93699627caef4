-- uses: period_readings
SELECT meter_id, read_at, export_wh FROM period_readings
