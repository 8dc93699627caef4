-- uses: lga_consumption
SELECT the_month, region_id AS LGA_NAME23, customer_class AS class, kwh, meter_count AS nmi_count FROM lga_consumption
