SELECT b.meter_id, start_date, end_date, credited_kwh,
    (coalesce(sum(export_wh) FILTER (export_wh > 0), 0)::DECIMAL(20, 0) * 0.001)::DECIMAL(28, 3) AS metered_kwh,
    (credited_kwh - metered_kwh)::DECIMAL(28, 3) AS gap_kwh,
    end_date - start_date + 1 - count(DISTINCT read_at::DATE) AS unread_days
FROM (
    SELECT meter_id, start_date, end_date, coalesce(sum(volume), 0)::DECIMAL(28, 3) AS credited_kwh
    FROM billing_lines
    WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30' AND category_id = '100' AND units = 'KWH'
        AND reversal_id IS NULL AND time_block IN ('PFI', 'GOP', 'GPK') AND meter_id IS NOT NULL
        AND start_date <= end_date
    GROUP BY ALL
) b
LEFT JOIN interval_reads r
    ON r.meter_id = b.meter_id AND export_wh IS NOT NULL AND read_at::DATE BETWEEN start_date AND end_date
GROUP BY b.meter_id, start_date, end_date, credited_kwh
