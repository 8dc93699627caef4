-- uses: current_meter_locations, point_regions
SELECT meter_id, region_id
FROM current_meter_locations JOIN point_regions USING (lon, lat)
WHERE layer = 'lga' AND region_id IS NOT NULL
