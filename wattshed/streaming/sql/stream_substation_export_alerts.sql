-- uses: dated_reads, meter_substations
SELECT substation_id, read_date + first_slot * INTERVAL 30 MINUTE AS hour_start,
       CAST(sum(export_wh) AS BIGINT) AS total_wh, count(*) AS reading_count, max(export_wh) AS max_wh
FROM (SELECT *, unnest([slot - 1, slot]) AS first_slot FROM dated_reads WHERE read_at IS NOT NULL AND export_wh > 0)
JOIN meter_substations USING (meter_id)
GROUP BY substation_id, hour_start
HAVING total_wh > 10000
