-- uses: bills
WITH billed AS (
    SELECT meter_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS the_day, 1 AS bill
    FROM bills
    UNION ALL
    SELECT meter_id, CAST(unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY)) AS DATE), 0
    FROM bills
    GROUP BY meter_id
), faults AS (
    SELECT meter_id, the_day, CASE WHEN sum(bill) = 0 THEN 'gap' ELSE 'overlap' END AS kind,
           the_day - CAST(row_number() OVER (PARTITION BY meter_id, kind ORDER BY the_day) AS INTEGER) AS run
    FROM billed
    GROUP BY meter_id, the_day
    HAVING sum(bill) <> 1
)
SELECT meter_id, kind, min(the_day) AS first_day, max(the_day) AS last_day, count(*) AS day_count
FROM faults
GROUP BY meter_id, kind, run
