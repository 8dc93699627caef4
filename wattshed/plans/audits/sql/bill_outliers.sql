-- uses: bills
WITH daily AS (
    SELECT meter_id, start_date, end_date, CAST(kwh AS DOUBLE) / day_count AS daily_kwh FROM bills WHERE kwh IS NOT NULL
), usual AS (
    SELECT meter_id, median(daily_kwh) AS median_daily_kwh FROM daily GROUP BY meter_id HAVING count(*) >= 6
)
SELECT *, CASE WHEN daily_kwh > median_daily_kwh THEN 'high' ELSE 'low' END AS direction
FROM daily JOIN usual USING (meter_id)
WHERE median_daily_kwh > 0 AND daily_kwh NOT BETWEEN median_daily_kwh / 4 AND median_daily_kwh * 4
