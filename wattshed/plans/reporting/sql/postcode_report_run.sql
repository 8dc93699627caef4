-- uses: postcode_consumption, postcode_solar_export
SELECT 'consumption' AS measure, * FROM postcode_consumption
UNION ALL
SELECT 'solar', the_month, region_id, NULL, solar_kwh_export, meter_count FROM postcode_solar_export
