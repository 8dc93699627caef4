-- uses: dated_reads, report_months, solar_eligible_meter_months, dimension_counts
WITH judged AS (
    SELECT the_month, coalesce(kwh, 0) AS kwh, placed,
           CASE WHEN r.meter_id IS NULL THEN 'no_meter'
                WHEN coalesce(export_wh, 0) <= 0 THEN 'not_positive'
                WHEN read_at > month_end + TIME '23:59:00' THEN 'after_cutoff'
                WHEN e.meter_id IS NULL THEN 'not_eligible'
                WHEN placed IS NULL THEN 'unbilled'
                WHEN placed = 0 THEN 'no_region'
                ELSE 'reported' END AS outcome
    FROM dated_reads r
    JOIN report_months USING (the_month)
    LEFT JOIN solar_eligible_meter_months e USING (the_month, meter_id)
    LEFT JOIN dimension_counts USING (meter_id)
)
SELECT the_month, outcome, count(*) AS reading_count, CAST(sum(kwh) AS DECIMAL(28, 3)) AS kwh,
       CAST(sum(CASE WHEN outcome = 'reported' THEN kwh * placed ELSE 0 END) AS DECIMAL(28, 3)) AS reported_kwh
FROM judged
GROUP BY the_month, outcome
