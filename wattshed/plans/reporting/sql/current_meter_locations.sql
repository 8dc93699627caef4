-- uses: current_versions
SELECT DISTINCT meter_id, lat, lon FROM current_versions
