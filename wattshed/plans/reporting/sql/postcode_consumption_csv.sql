-- uses: postcode_consumption
SELECT * FROM postcode_consumption
