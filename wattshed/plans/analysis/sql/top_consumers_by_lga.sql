-- uses: meter_lga_dimension, meter_year_consumption
SELECT region_id,
       CAST(row_number() OVER (PARTITION BY region_id ORDER BY kwh DESC, meter_id) AS INTEGER) AS rank_no,
       meter_id, CAST(kwh AS DECIMAL(28, 3)) AS kwh,
       CAST(kwh AS DOUBLE) / CAST(sum(kwh) OVER (PARTITION BY region_id) AS DOUBLE) AS share
FROM (SELECT DISTINCT region_id, meter_id FROM meter_lga_dimension) JOIN meter_year_consumption USING (meter_id)
WHERE region_id IS NOT NULL AND kwh > 0
QUALIFY rank_no <= 10
