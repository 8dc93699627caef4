-- uses: dated_reads
SELECT meter_id, CAST(sum(export_wh) AS BIGINT) AS total_wh, CAST(sum(kwh) AS DECIMAL(28, 3)) AS kwh
FROM dated_reads
GROUP BY meter_id
