SELECT * FROM billing_lines WHERE reversal_id IS NULL
