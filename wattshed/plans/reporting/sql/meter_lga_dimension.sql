-- uses: meter_standing_data, point_regions
SELECT s.meter_id, s.customer_class, r.region_id
FROM meter_standing_data s
LEFT JOIN point_regions r ON r.layer = 'lga' AND r.lon = s.lon AND r.lat = s.lat
