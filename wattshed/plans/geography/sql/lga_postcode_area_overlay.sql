-- uses: feature_overlaps
SELECT o.feature_a AS lga_feature, o.feature_b AS postcode_feature, o.region_a AS lga_name, o.region_b AS postcode,
       o.area AS common_area, o.area / whole.area AS share_of_postcode
FROM feature_overlaps o JOIN feature_overlaps whole USING (layer_b, feature_b)
WHERE o.layer_a = 'lga' AND layer_b = 'postcode' AND whole.layer_a = 'postcode' AND whole.feature_a = feature_b
