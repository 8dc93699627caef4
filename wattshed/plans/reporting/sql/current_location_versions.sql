-- uses: current_versions
SELECT meter_id, substation_id, lat, lon, effective_on FROM current_versions
