-- uses: layer_edges
-- Every known point against every edge at its latitude: the features that it is inside of or on.
WITH points AS (
    SELECT lon, lat FROM meter_locations UNION SELECT lon, lat FROM location_updates
), sides AS (
    SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
    FROM points JOIN layer_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE isfinite(lon) AND isfinite(lat)
)
SELECT layer, feature_id, region_id, lon, lat,
       bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border
FROM sides
GROUP BY layer, feature_id, region_id, lon, lat
HAVING on_border OR count(*) FILTER ((y1 > lat) <> (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1
