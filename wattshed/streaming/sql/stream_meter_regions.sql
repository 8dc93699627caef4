-- uses: point_regions
WITH deciding AS (
    SELECT *
    FROM location_updates
    WHERE meter_id IS NOT NULL AND effective_on IS NOT NULL AND change_type IN ('MOVE', 'RETIRE')
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY effective_on DESC, received_at DESC, update_id DESC) = 1
)
SELECT meter_id, update_id, effective_on,
       min(region_id) FILTER (layer = 'lga') AS lga_name, min(region_id) FILTER (layer = 'postcode') AS postcode
FROM deciding LEFT JOIN point_regions USING (lon, lat)
WHERE change_type = 'MOVE'
GROUP BY meter_id, update_id, effective_on
