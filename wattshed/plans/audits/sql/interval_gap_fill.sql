-- uses: interval_reads_upsert
WITH known AS (
    SELECT meter_id, read_at, export_wh, lead(export_wh) OVER by_time AS next_wh,
           date_diff('minute', read_at, lead(read_at) OVER by_time) // 30 AS steps
    FROM interval_reads_upsert
    WHERE epoch_us(read_at) % 1800000000 = 0 AND export_wh >= 0
    WINDOW by_time AS (PARTITION BY meter_id ORDER BY read_at)
)
SELECT meter_id, read_at + step * INTERVAL 30 MINUTE AS read_at,
       (export_wh * (steps - step) + next_wh * step) / steps AS estimated_wh, CAST(steps - 1 AS INTEGER) AS gap_slots
FROM (SELECT *, unnest(range(1, steps)) AS step FROM known WHERE steps <= 5)
