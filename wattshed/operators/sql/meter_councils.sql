-- uses: current_versions, point_regions
SELECT DISTINCT meter_id, region_id
FROM current_versions JOIN point_regions USING (lon, lat)
WHERE layer = 'lga' AND meter_id IS NOT NULL AND region_id IS NOT NULL
