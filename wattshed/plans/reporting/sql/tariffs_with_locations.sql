-- uses: meter_latest_tariff, current_meter_locations
SELECT meter_id, tariff, lat, lon FROM meter_latest_tariff LEFT JOIN current_meter_locations USING (meter_id)
