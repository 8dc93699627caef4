-- uses: lga_solar_export
SELECT * FROM lga_solar_export
