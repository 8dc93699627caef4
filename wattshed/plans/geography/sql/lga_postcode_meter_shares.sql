-- uses: current_versions, point_regions
WITH pairs AS (
    SELECT l.region_id AS lga_name, p.region_id AS postcode, count(DISTINCT meter_id) AS meter_count
    FROM current_versions
    JOIN point_regions l USING (lon, lat)
    JOIN point_regions p USING (lon, lat)
    WHERE l.layer = 'lga' AND p.layer = 'postcode'
      AND meter_id IS NOT NULL AND l.region_id IS NOT NULL AND p.region_id IS NOT NULL
    GROUP BY lga_name, postcode
)
SELECT *,
       meter_count / sum(meter_count) OVER (PARTITION BY postcode) AS share_of_postcode,
       meter_count / sum(meter_count) OVER (PARTITION BY lga_name) AS share_of_lga
FROM pairs
