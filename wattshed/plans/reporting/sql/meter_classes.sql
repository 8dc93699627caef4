-- uses: tariffs_with_classes
SELECT meter_id, customer_class FROM tariffs_with_classes
