-- uses: dated_reads, report_months, solar_eligible_meter_months
WITH missed AS (
    SELECT the_month, month_end, meter_id,
           CAST(sum(kwh) AS DECIMAL(28, 3)) AS kwh, count(DISTINCT read_date) AS export_days
    FROM dated_reads
    JOIN report_months USING (the_month)
    ANTI JOIN solar_eligible_meter_months USING (the_month, meter_id)
    WHERE meter_id IS NOT NULL AND export_wh > 0
    GROUP BY the_month, month_end, meter_id
)
SELECT the_month, meter_id,
       CASE WHEN count(h.meter_id) = 0 THEN 'unknown_meter'
            WHEN bool_or(valid_from <= month_end AND valid_to >= the_month) IS NOT TRUE THEN 'no_version'
            WHEN bool_or(valid_from <= month_end AND valid_to >= the_month AND solar_installed = 'Yes')
                THEN 'not_connected'
            ELSE 'no_solar' END AS reason,
       kwh, export_days
FROM missed LEFT JOIN meter_history h USING (meter_id)
GROUP BY the_month, meter_id, kwh, export_days
