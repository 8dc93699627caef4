-- uses: current_meter_locations, layer_edges
-- The distance from each point to each named council that has an edge within 0.06 of its latitude.
WITH projected AS (
    SELECT *,
           coalesce(((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
                    / nullif((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1), 0), 0) AS along,
           greatest(0, least(1, along)) AS t
    FROM (SELECT DISTINCT lon, lat FROM current_meter_locations WHERE abs(lon) < 1e9 AND abs(lat) < 1e9)
    JOIN layer_edges ON lat BETWEEN least(y1, y2) - 0.06 AND greatest(y1, y2) + 0.06
    WHERE layer = 'lga' AND region_id IS NOT NULL
)
SELECT lon, lat, feature_id, region_id,
       min(sqrt(pow(lon - x1 - t * (x2 - x1), 2) + pow(lat - y1 - t * (y2 - y1), 2))) AS distance
FROM projected
GROUP BY lon, lat, feature_id, region_id
