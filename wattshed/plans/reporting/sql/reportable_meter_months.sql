-- uses: lga_entries
SELECT meter_id, the_month, kwh, customer_class, region_id, count(*) AS copies FROM lga_entries GROUP BY ALL
