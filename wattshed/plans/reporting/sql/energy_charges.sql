SELECT * FROM billing_lines WHERE category_id = '100' AND units = 'KWH'
