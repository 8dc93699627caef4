-- uses: dimension_counts, current_versions, point_features, meter_year_consumption
SELECT d.meter_id,
       CASE WHEN count(v.meter_id) = 0 THEN 'no_location'
            WHEN bool_or(isfinite(v.lat) AND isfinite(v.lon)) IS NOT TRUE THEN 'no_coordinates'
            WHEN bool_or(NOT on_border) THEN 'unnamed_region'
            WHEN bool_or(on_border) THEN 'on_border'
            ELSE 'outside' END AS reason,
       CAST(coalesce(max(kwh), 0) AS DECIMAL(28, 3)) AS kwh
FROM dimension_counts d
LEFT JOIN current_versions v USING (meter_id)
LEFT JOIN meter_year_consumption USING (meter_id)
LEFT JOIN point_features f ON f.layer = 'lga' AND f.lon = v.lon AND f.lat = v.lat
WHERE placed = 0
GROUP BY d.meter_id
