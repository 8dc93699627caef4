SELECT line_id, end_date, CAST(date_trunc('month', end_date) AS DATE) AS the_month FROM billing_lines
