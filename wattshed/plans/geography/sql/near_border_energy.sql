-- uses: current_meter_locations, council_distances, meter_year_consumption
WITH near AS (
    SELECT DISTINCT region_id, margin_millidegrees, meter_id
    FROM current_meter_locations
    JOIN council_distances USING (lon, lat)
    JOIN (VALUES (1), (5), (20)) AS margins(margin_millidegrees) ON distance <= margin_millidegrees / 1000
    WHERE meter_id IS NOT NULL
)
SELECT region_id, margin_millidegrees, count(*) AS meter_count, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh
FROM near LEFT JOIN meter_year_consumption USING (meter_id)
GROUP BY region_id, margin_millidegrees
