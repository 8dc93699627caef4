WITH lines AS (
    SELECT DISTINCT line_id, reversal_id, meter_id, CAST(volume AS DECIMAL(27, 3)) AS volume FROM billing_lines
)
SELECT r.line_id, r.reversal_id, r.meter_id,
       CASE WHEN p.line_id IS NULL THEN 'missing'
            WHEN r.meter_id IS DISTINCT FROM p.meter_id THEN 'other_meter'
            WHEN r.volume + p.volume IS DISTINCT FROM 0 THEN 'unbalanced'
            WHEN p.reversal_id IS DISTINCT FROM r.line_id THEN 'one_sided'
            ELSE 'paired' END AS status,
       CAST(r.volume + p.volume AS DECIMAL(28, 3)) AS net_volume
FROM lines r LEFT JOIN lines p ON p.line_id = r.reversal_id AND p.line_id <> r.line_id
WHERE r.reversal_id IS NOT NULL
