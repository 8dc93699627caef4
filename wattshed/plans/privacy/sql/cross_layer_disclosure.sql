-- uses: lga_entries, postcode_entries
WITH councils AS (
    SELECT the_month, customer_class, region_id AS lga_name, list(DISTINCT meter_id) AS a
    FROM lga_entries
    GROUP BY ALL
), postcodes AS (
    SELECT the_month, customer_class, region_id AS postcode, list(DISTINCT meter_id) AS b
    FROM postcode_entries
    GROUP BY ALL
)
SELECT the_month, customer_class, lga_name, postcode, len(a) AS lga_meters, len(b) AS postcode_meters,
       abs(len(a) - len(b)) AS exposed_meters
FROM councils JOIN postcodes USING (the_month, customer_class)
WHERE len(a) >= 10 AND len(b) >= 10 AND exposed_meters BETWEEN 1 AND 9 AND (list_has_all(a, b) OR list_has_all(b, a))
