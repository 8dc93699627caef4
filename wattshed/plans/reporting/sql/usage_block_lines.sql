SELECT * FROM billing_lines WHERE time_block NOT IN ('PFI', 'GOP', 'GPK')
