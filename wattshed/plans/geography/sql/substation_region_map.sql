-- uses: current_versions, point_regions
WITH supplied AS (
    SELECT * FROM current_versions WHERE meter_id IS NOT NULL AND substation_id IS NOT NULL
), votes AS (
    SELECT substation_id, layer, region_id, count(DISTINCT meter_id) AS meters
    FROM supplied JOIN point_regions USING (lon, lat)
    WHERE region_id IS NOT NULL
    GROUP BY substation_id, layer, region_id
), winners AS (
    SELECT substation_id, layer, first(region_id ORDER BY meters DESC, region_id) AS region_id, count(*) AS regions
    FROM votes
    GROUP BY substation_id, layer
)
SELECT s.substation_id, s.meter_count,
       l.region_id AS lga_name, coalesce(l.regions, 0) AS lga_count,
       p.region_id AS postcode, coalesce(p.regions, 0) AS postcode_count
FROM (SELECT substation_id, count(DISTINCT meter_id) AS meter_count FROM supplied GROUP BY substation_id) s
LEFT JOIN winners l ON l.substation_id = s.substation_id AND l.layer = 'lga'
LEFT JOIN winners p ON p.substation_id = s.substation_id AND p.layer = 'postcode'
