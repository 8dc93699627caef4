-- uses: meter_latest_tariff, meter_year_consumption
WITH in_use AS (
    SELECT tariff, count(*) AS meter_count, CAST(coalesce(sum(kwh), 0) AS DECIMAL(28, 3)) AS kwh
    FROM meter_latest_tariff LEFT JOIN meter_year_consumption USING (meter_id)
    WHERE meter_id IS NOT NULL
    GROUP BY tariff
)
SELECT u.tariff,
       CASE WHEN count(listed) = 0 THEN 'unlisted'
            WHEN count(customer_class) = 0 THEN 'null_class'
            WHEN count(DISTINCT customer_class) > 1 THEN 'conflicting'
            WHEN count(customer_class) > 1 THEN 'repeated' END AS problem,
       meter_count, kwh
FROM in_use u LEFT JOIN (SELECT *, true AS listed FROM tariff_classes) c ON c.tariff IS NOT DISTINCT FROM u.tariff
GROUP BY u.tariff, meter_count, kwh
HAVING problem IS NOT NULL
