-- uses: lga_consumption, lga_solar_export
SELECT 'consumption' AS measure, * FROM lga_consumption
UNION ALL
SELECT 'solar', the_month, region_id, NULL, solar_kwh_export, meter_count FROM lga_solar_export
