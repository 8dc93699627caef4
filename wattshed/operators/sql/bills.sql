-- uses: consumption_lines
SELECT meter_id, start_date, end_date, sum(volume) AS kwh, end_date - start_date + 1 AS day_count
FROM consumption_lines
WHERE meter_id IS NOT NULL AND start_date <= end_date
GROUP BY meter_id, start_date, end_date
