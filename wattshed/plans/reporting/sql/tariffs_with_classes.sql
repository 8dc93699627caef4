-- uses: meter_latest_tariff
SELECT t.meter_id, t.tariff, c.customer_class
FROM meter_latest_tariff t LEFT JOIN tariff_classes c ON c.tariff IS NOT DISTINCT FROM t.tariff
