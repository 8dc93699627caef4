SELECT * FROM interval_reads WHERE export_wh > 0
