-- uses: current_versions
SELECT DISTINCT meter_id, substation_id
FROM current_versions
WHERE meter_id IS NOT NULL AND substation_id IS NOT NULL
