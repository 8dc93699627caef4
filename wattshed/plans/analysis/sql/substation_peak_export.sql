-- uses: dated_reads, meter_substations
WITH slots AS (
    SELECT substation_id, the_month, meter_id, read_date + slot * INTERVAL 30 MINUTE AS peak_start, sum(export_wh) AS wh
    FROM dated_reads JOIN meter_substations USING (meter_id)
    WHERE read_at IS NOT NULL AND export_wh > 0
    GROUP BY substation_id, the_month, meter_id, peak_start
), peaks AS (
    SELECT substation_id, the_month, peak_start, CAST(sum(wh) AS BIGINT) AS peak_wh, count(*) AS peak_meters
    FROM slots
    GROUP BY substation_id, the_month, peak_start
    QUALIFY row_number() OVER (PARTITION BY substation_id, the_month ORDER BY peak_wh DESC, peak_start) = 1
), own AS (
    SELECT substation_id, the_month, max(wh) AS wh FROM slots GROUP BY substation_id, the_month, meter_id
)
SELECT peaks.*, CAST(sum(own.wh) AS BIGINT) AS own_peaks_wh
FROM peaks JOIN own USING (substation_id, the_month)
GROUP BY ALL
