SELECT *,
       CAST(date_trunc('month', read_at) AS DATE) AS the_month,
       CAST(read_at AS DATE) AS read_date,
       CAST(hour(read_at) * 2 + minute(read_at) // 30 AS INTEGER) AS slot,
       CAST(export_wh AS DECIMAL(20, 0)) * 0.001 AS kwh
FROM interval_reads
