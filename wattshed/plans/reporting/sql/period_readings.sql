-- uses: report_months
SELECT interval_reads.*
FROM interval_reads JOIN report_months ON read_at BETWEEN the_month AND month_end + TIME '23:59:00'
