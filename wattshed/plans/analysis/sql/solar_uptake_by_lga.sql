-- uses: meter_councils
WITH connected AS (
    SELECT CAST(first_day AS DATE) AS the_month, meter_id, coalesce(bool_or(solar_installed = 'Yes'), false) AS solar
    FROM generate_series(DATE '2022-06-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS months(first_day)
    JOIN meter_history ON valid_from <= last_day(first_day) AND valid_to >= first_day
    WHERE supply_connected = 'TRUE'
    GROUP BY the_month, meter_id
)
SELECT c.the_month, region_id, count(*) AS connected_meters, count(*) FILTER (c.solar) AS solar_meters,
       count(*) FILTER (c.solar AND earlier.solar IS NOT TRUE) AS new_solar_meters,
       solar_meters / connected_meters AS solar_share
FROM connected c
JOIN meter_councils USING (meter_id)
LEFT JOIN connected earlier ON earlier.meter_id = c.meter_id AND earlier.the_month = c.the_month - INTERVAL 1 MONTH
WHERE c.the_month >= DATE '2022-07-01'
GROUP BY c.the_month, region_id
