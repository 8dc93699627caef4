-- uses: report_days
WITH covered AS (
    SELECT meter_id, the_day,
           the_day - CAST(row_number() OVER (PARTITION BY meter_id ORDER BY the_day) AS INTEGER) AS run
    FROM meter_history JOIN report_days ON the_day BETWEEN valid_from AND valid_to
    WHERE meter_id IS NOT NULL AND supply_connected = 'TRUE' AND solar_installed = 'Yes'
    GROUP BY meter_id, the_day
)
SELECT meter_id, min(the_day) AS span_start, max(the_day) AS span_end, count(*) AS day_count
FROM covered
GROUP BY meter_id, run
