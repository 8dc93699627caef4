-- uses: dated_reads
WITH days AS (
    SELECT meter_id, read_date, count(*) - count(DISTINCT read_at) AS surplus_rows,
           count(*) FILTER (received_at > read_at + INTERVAL 48 HOUR) AS late_rows,
           list_sort(list_concat([-1, 48], list(DISTINCT slot) FILTER (export_wh IS NOT NULL))) AS posts
    FROM dated_reads
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
    GROUP BY meter_id, read_date
)
SELECT meter_id, read_date, CAST(len(posts) - 2 AS INTEGER) AS filled_slots,
       list_max([posts[i + 1] - posts[i] - 1 FOR i IN range(1, len(posts))]) AS longest_gap, surplus_rows, late_rows
FROM days
