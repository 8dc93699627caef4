-- uses: consumption_lines, report_months
SELECT the_month, meter_id, CAST(sum(volume) AS DECIMAL(28, 3)) AS kwh
FROM consumption_lines JOIN report_months USING (the_month)
GROUP BY the_month, meter_id
