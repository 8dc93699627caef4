-- The copy after three runs: on 2023-01-01, on 2023-07-01 and after the last arrival.
WITH copied AS (
    SELECT 'billing_lines' AS source_table, meter_id, posted_at AS arrived_at, volume AS amount FROM billing_lines
    UNION ALL SELECT 'interval_reads', meter_id, received_at, export_wh FROM interval_reads
    UNION ALL SELECT 'meter_history', meter_id, NULL, NULL FROM meter_history
    UNION ALL SELECT 'meter_locations', meter_id, NULL, NULL FROM meter_locations
)
SELECT source_table, CASE WHEN arrived_at < '2023-01-01' THEN 1 WHEN arrived_at < '2023-07-01' THEN 2 ELSE 3 END
    AS run_no, meter_id, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28, 3)) AS amount
FROM copied
GROUP BY ALL
