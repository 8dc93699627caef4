SELECT 'lga' AS layer, feature_id, lga_name23 AS region_id, rings FROM lga_boundaries
UNION ALL
SELECT 'postcode', feature_id, poa_code21, rings FROM postcode_boundaries
