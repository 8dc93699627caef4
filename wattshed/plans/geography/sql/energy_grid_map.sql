-- uses: current_meter_locations, meter_year_consumption, meter_monthly_export
WITH meter_cells AS (
    SELECT DISTINCT meter_id, cells_per_degree,
           TRY_CAST(floor(lon * cells_per_degree) AS BIGINT) AS cell_x,
           TRY_CAST(floor(lat * cells_per_degree) AS BIGINT) AS cell_y
    FROM (SELECT *, unnest([4, 16, 64]) AS cells_per_degree FROM current_meter_locations)
    WHERE meter_id IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND isfinite(lon + lat)
), exported AS (
    SELECT meter_id, sum(solar_kwh_export) AS solar_kwh_export FROM meter_monthly_export GROUP BY meter_id
)
SELECT cells_per_degree, cell_x, cell_y, count(*) AS meter_count,
       CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh,
       CAST(coalesce(sum(solar_kwh_export), 0) AS DECIMAL(28, 3)) AS solar_kwh_export
FROM meter_cells
LEFT JOIN meter_year_consumption USING (meter_id)
LEFT JOIN exported USING (meter_id)
GROUP BY cells_per_degree, cell_x, cell_y
