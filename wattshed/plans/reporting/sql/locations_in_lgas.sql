-- uses: current_meter_locations, point_regions
SELECT l.*, r.region_id
FROM current_meter_locations l LEFT JOIN point_regions r ON r.layer = 'lga' AND r.lon = l.lon AND r.lat = l.lat
