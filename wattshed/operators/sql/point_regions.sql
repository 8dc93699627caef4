-- uses: point_features
SELECT layer, feature_id, region_id, lon, lat FROM point_features WHERE NOT on_border
