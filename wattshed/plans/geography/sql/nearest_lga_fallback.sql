-- uses: current_meter_locations, point_regions, council_distances
WITH tied AS (
    SELECT * FROM council_distances QUALIFY distance <= min(distance) OVER (PARTITION BY lon, lat) + 1e-12
), closest AS (
    SELECT lon, lat, arg_min(region_id, feature_id) AS region_id, min(distance) AS distance
    FROM tied
    GROUP BY lon, lat
    HAVING min(distance) <= 0.05
)
SELECT meter_id, lat, lon, region_id, distance
FROM current_meter_locations
ANTI JOIN (SELECT * FROM point_regions WHERE layer = 'lga' AND region_id IS NOT NULL) USING (lon, lat)
LEFT JOIN closest USING (lon, lat)
WHERE meter_id IS NOT NULL AND isfinite(lon) AND isfinite(lat)
