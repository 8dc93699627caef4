-- uses: lga_consumption
SELECT * FROM lga_consumption
