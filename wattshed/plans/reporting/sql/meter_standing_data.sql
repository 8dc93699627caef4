-- uses: meter_latest_tariff, current_meter_locations
SELECT t.meter_id, c.customer_class, l.lat, l.lon
FROM meter_latest_tariff t
LEFT JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff
LEFT JOIN current_meter_locations l ON l.meter_id = t.meter_id
