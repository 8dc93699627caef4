-- uses: layer_edges
-- The area common to any two features, from the gaps between all their edges at equal heights.
-- It relies on outlines running clockwise and holes anticlockwise.
WITH slanting AS (
    SELECT layer, feature_id, region_id, x1, y1, (x2 - x1) / (y2 - y1) AS slope, sign(y2 - y1) AS heading,
           least(y1, y2) AS low, greatest(y1, y2) AS high,
           min(least(x1, x2)) OVER feature AS west, max(greatest(x1, x2)) OVER feature AS east
    FROM layer_edges
    WHERE y1 <> y2
    WINDOW feature AS (PARTITION BY layer, feature_id)
), gaps AS (
    SELECT a.layer AS layer_a, a.feature_id AS feature_a, a.region_id AS region_a,
           b.layer AS layer_b, b.feature_id AS feature_b, b.region_id AS region_b,
           a.heading * b.heading AS alike, greatest(a.low, b.low) AS bottom, least(a.high, b.high) AS top,
           (a.x1 - b.x1) + a.slope * (bottom - a.y1) - b.slope * (bottom - b.y1) AS u,
           (a.x1 - b.x1) + a.slope * (top - a.y1) - b.slope * (top - b.y1) AS v,
           CASE WHEN u * v >= 0 THEN abs(u + v) / 2 ELSE (u * u + v * v) / abs(u - v) / 2 END AS mean_gap
    FROM slanting a JOIN slanting b ON a.low < b.high AND b.low < a.high
    WHERE greatest(a.west, b.west) < least(a.east, b.east)
      AND (a.layer < b.layer OR (a.layer = b.layer AND a.feature_id <= b.feature_id))
)
SELECT layer_a, feature_a, region_a, layer_b, feature_b, region_b, fsum(-alike * mean_gap * (top - bottom)) / 2 AS area
FROM gaps
GROUP BY layer_a, feature_a, region_a, layer_b, feature_b, region_b
HAVING area > 1e-9
