SELECT translate(regexp_replace(meter_id, '^ +| +$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS match_id,
    count(*) FILTER (origin = 'billing') AS billing_rows,
    count(*) FILTER (origin = 'location') AS location_rows,
    count(*) FILTER (origin = 'history') AS history_rows,
    count(*) FILTER (origin = 'reading') AS reading_rows,
    count(DISTINCT meter_id) AS spellings,
    count(*) FILTER (regexp_matches(meter_id, '^ | $|[a-z]')) AS misspelt_rows
FROM (
    SELECT meter_id, 'billing' AS origin FROM billing_lines
    UNION ALL SELECT meter_id, 'location' FROM meter_locations
    UNION ALL SELECT meter_id, 'history' FROM meter_history
    UNION ALL SELECT meter_id, 'reading' FROM interval_reads
)
WHERE meter_id IS NOT NULL
GROUP BY match_id
HAVING spellings > 1 OR billing_rows = 0 OR location_rows = 0 OR history_rows = 0
