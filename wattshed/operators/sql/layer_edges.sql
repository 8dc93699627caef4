-- uses: layer_features
SELECT layer, feature_id, region_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (
    SELECT layer, feature_id, region_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT layer, feature_id, region_id, unnest(rings) AS ring FROM layer_features)
)
