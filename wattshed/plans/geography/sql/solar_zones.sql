-- uses: current_meter_locations, solar_eligible_meter_months
WITH RECURSIVE occupied AS (
    SELECT TRY_CAST(floor(lon * 32) AS BIGINT) AS cell_x, TRY_CAST(floor(lat * 32) AS BIGINT) AS cell_y,
           count(DISTINCT meter_id) AS meter_count
    FROM current_meter_locations JOIN solar_eligible_meter_months USING (meter_id)
    WHERE the_month = DATE '2023-06-01' AND abs(lon) <= 180 AND abs(lat) <= 90 AND isfinite(lon + lat)
    GROUP BY cell_x, cell_y
), reached(cell_x, cell_y, x, y, meters) AS (
    SELECT cell_x, cell_y, cell_x, cell_y, meter_count FROM occupied
    UNION
    SELECT r.cell_x, r.cell_y, o.cell_x, o.cell_y, o.meter_count
    FROM reached r JOIN occupied o ON o.cell_x BETWEEN r.x - 1 AND r.x + 1 AND o.cell_y BETWEEN r.y - 1 AND r.y + 1
)
SELECT cell_x, cell_y, meter_count, min(x) AS zone_x, first(y ORDER BY x, y) AS zone_y,
       count(*) AS zone_cells, CAST(sum(meters) AS BIGINT) AS zone_meters
FROM occupied JOIN reached USING (cell_x, cell_y)
GROUP BY cell_x, cell_y, meter_count
