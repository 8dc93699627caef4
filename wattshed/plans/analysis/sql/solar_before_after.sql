-- uses: bills
WITH installed AS (
    SELECT meter_id, min(valid_from) AS solar_from FROM meter_history WHERE solar_installed = 'Yes' GROUP BY meter_id
), sided AS (
    SELECT *, start_date >= solar_from - 365 AND end_date < solar_from AS is_before,
           start_date >= solar_from AND end_date <= solar_from + 364 AS is_after
    FROM bills JOIN installed USING (meter_id)
    WHERE kwh IS NOT NULL
)
SELECT meter_id, solar_from,
       CAST(sum(day_count) FILTER (is_before) AS BIGINT) AS days_before,
       CAST(sum(day_count) FILTER (is_after) AS BIGINT) AS days_after,
       CAST(sum(kwh) FILTER (is_before) AS DOUBLE) / days_before AS daily_kwh_before,
       CAST(sum(kwh) FILTER (is_after) AS DOUBLE) / days_after AS daily_kwh_after
FROM sided
GROUP BY meter_id, solar_from
HAVING days_before >= 90 AND days_after >= 90
