-- uses: meter_postcode_dimension, meter_year_consumption
WITH households AS (
    SELECT DISTINCT region_id, meter_id, CAST(kwh AS DOUBLE) AS kwh
    FROM meter_postcode_dimension JOIN meter_year_consumption USING (meter_id)
    WHERE region_id IS NOT NULL AND customer_class = 'Residential' AND kwh IS NOT NULL
)
SELECT region_id, count(*) AS meter_count, avg(kwh) AS mean_kwh,
       quantile_cont(kwh, 0.1) AS p10_kwh, quantile_cont(kwh, 0.5) AS p50_kwh, quantile_cont(kwh, 0.9) AS p90_kwh
FROM households
GROUP BY region_id
HAVING count(*) >= 10
