-- uses: dated_reads, solar_eligible_meter_months
WITH observed AS (
    SELECT meter_id, read_date, max(export_wh) <= 0 AS silent, max(read_date) OVER (PARTITION BY meter_id) AS last_seen,
           row_number() OVER (PARTITION BY meter_id ORDER BY read_date)
           - row_number() OVER (PARTITION BY meter_id, silent ORDER BY read_date) AS run
    FROM dated_reads JOIN solar_eligible_meter_months USING (the_month, meter_id)
    WHERE export_wh IS NOT NULL AND slot BETWEEN 20 AND 29
    GROUP BY meter_id, read_date
)
SELECT meter_id, min(read_date) AS first_day, max(read_date) AS last_day, count(*) AS silent_days,
       max(last_seen) > max(read_date) AS recovered
FROM observed
WHERE silent
GROUP BY meter_id, run
HAVING count(*) >= 3
