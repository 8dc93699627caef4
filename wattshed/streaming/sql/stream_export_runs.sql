WITH marked AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) + INTERVAL 45 MINUTE AS after_gap
    FROM interval_reads
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND export_wh > 0
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY meter_id ORDER BY read_at) AS run_no FROM marked
)
SELECT meter_id, min(read_at) AS run_start, max(read_at) AS run_end, count(*) AS reading_count,
       CAST(sum(export_wh) AS BIGINT) AS total_wh
FROM numbered
GROUP BY meter_id, run_no
