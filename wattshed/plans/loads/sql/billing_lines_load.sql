WITH judged AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY line_id) > 1 THEN 'repeat'
                WHEN regexp_full_match(meter_id, '[0-9A-Z]{10}') IS NOT TRUE THEN 'bad_meter'
                WHEN end_date IS NULL THEN 'no_end_date'
                WHEN start_date > end_date THEN 'bad_dates'
                WHEN volume IS NULL THEN 'no_volume'
                WHEN category_id IS NULL OR units IS NULL OR time_block IS NULL THEN 'no_code'
                ELSE 'accepted' END AS status,
           CAST(date_trunc('month', end_date) AS DATE) AS the_month, volume
    FROM billing_lines
)
SELECT status, the_month, count(*) AS line_count, CAST(coalesce(sum(volume), 0) AS DECIMAL(28, 3)) AS volume
FROM judged
GROUP BY status, the_month
