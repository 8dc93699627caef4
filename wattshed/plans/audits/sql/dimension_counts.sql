-- uses: meter_lga_dimension
SELECT meter_id, count(customer_class) AS classed, count(region_id) AS placed,
       count(*) FILTER (customer_class IS NOT NULL AND region_id IS NOT NULL) AS complete
FROM meter_lga_dimension
WHERE meter_id IS NOT NULL
GROUP BY meter_id
