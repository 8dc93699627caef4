SELECT *,
       CAST(date_trunc('month', end_date) AS DATE) AS the_month,
       nullif(regexp_extract(tariff_block, '^[a-zA-Z0-9]+'), '') AS tariff
FROM billing_lines
WHERE category_id = '100' AND units = 'KWH' AND reversal_id IS NULL
