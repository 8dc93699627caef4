-- uses: lga_entries
WITH weights AS (
    SELECT the_month, region_id, customer_class, abs(coalesce(sum(kwh), 0)) AS weight, count(*) AS entries,
           row_number() OVER (PARTITION BY the_month, region_id, customer_class ORDER BY weight DESC) AS place
    FROM lga_entries
    GROUP BY the_month, region_id, customer_class, meter_id
)
SELECT the_month, region_id, customer_class, CAST(sum(entries) AS BIGINT) AS meter_count, count(*) AS distinct_meters,
       CAST(sum(weight) FILTER (place <= 2) AS DOUBLE) / CAST(nullif(sum(weight), 0) AS DOUBLE) AS top_two_share
FROM weights
GROUP BY the_month, region_id, customer_class
HAVING meter_count >= 10 AND (distinct_meters < 10 OR 5 * sum(weight) FILTER (place <= 2) > 3 * sum(weight))
