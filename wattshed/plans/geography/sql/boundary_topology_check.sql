-- uses: layer_edges, feature_overlaps
WITH owned AS (
    SELECT DISTINCT layer, feature_id, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM layer_edges
    WHERE x1 <> x2 OR y1 <> y2
), bordering AS (
    SELECT layer, a.feature_id AS feature_a, b.feature_id AS feature_b, sum(list_distance(p, q)) AS shared_length
    FROM owned a JOIN owned b USING (layer, p, q)
    GROUP BY layer, feature_a, feature_b
), overlapping AS (
    SELECT layer_a AS layer, feature_a, feature_b, area FROM feature_overlaps WHERE layer_a = layer_b
)
SELECT layer, feature_a, feature_b, coalesce(shared_length, 0) AS shared_length, coalesce(area, 0) AS overlap_area
FROM bordering FULL JOIN overlapping USING (layer, feature_a, feature_b)
WHERE feature_a < feature_b
