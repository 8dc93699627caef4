SELECT CASE WHEN meter_id IS NULL OR read_at IS NULL OR export_wh IS NULL OR export_wh < 0 OR received_at < read_at
            THEN 'invalid'
            WHEN received_at > read_at + INTERVAL 168 HOUR THEN 'late'
            ELSE 'on_time' END AS route,
       CAST(received_at AS DATE) AS received_date, count(*) AS row_count,
       CAST(coalesce(sum(export_wh), 0) AS BIGINT) AS total_wh
FROM (SELECT DISTINCT * FROM interval_reads)
GROUP BY route, received_date
