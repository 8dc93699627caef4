-- uses: lga_consumption
SELECT * FROM lga_consumption ORDER BY the_month, region_id, customer_class
