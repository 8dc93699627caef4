SELECT * FROM billing_lines WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
