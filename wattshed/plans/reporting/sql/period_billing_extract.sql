SELECT line_id, meter_id, end_date, volume, category_id, units, reversal_id, time_block, tariff_block
FROM billing_lines
WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
