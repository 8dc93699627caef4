-- uses: meter_lga_dimension
SELECT meter_id, customer_class, region_id, count(*) AS copies
FROM meter_lga_dimension
GROUP BY meter_id, customer_class, region_id
