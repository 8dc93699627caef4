SELECT meter_id, read_at, export_wh, received_at
FROM interval_reads
WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, export_wh DESC NULLS LAST) = 1
