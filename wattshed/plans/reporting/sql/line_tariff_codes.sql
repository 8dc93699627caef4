SELECT line_id, tariff_block, nullif(regexp_extract(tariff_block, '^[a-zA-Z0-9]+'), '') AS tariff FROM billing_lines
