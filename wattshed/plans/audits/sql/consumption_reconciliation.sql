-- uses: dimension_counts
WITH judged AS (
    SELECT CAST(date_trunc('month', end_date) AS DATE) AS the_month, coalesce(volume, 0) AS volume, complete,
           CASE WHEN (category_id = '100' AND units = 'KWH') IS NOT TRUE THEN 'not_energy'
                WHEN reversal_id IS NOT NULL THEN 'reversed'
                WHEN time_block IS NULL OR time_block IN ('PFI', 'GOP', 'GPK') THEN 'excluded_block'
                WHEN meter_id IS NULL THEN 'no_meter'
                WHEN classed = 0 THEN 'no_class'
                WHEN placed = 0 THEN 'no_region'
                ELSE 'reported' END AS outcome
    FROM billing_lines LEFT JOIN dimension_counts USING (meter_id)
    WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
)
SELECT the_month, outcome, count(*) AS line_count, CAST(sum(volume) AS DECIMAL(28, 3)) AS volume,
       CAST(sum(CASE WHEN outcome = 'reported' THEN volume * complete ELSE 0 END) AS DECIMAL(28, 3)) AS reported_kwh
FROM judged
GROUP BY the_month, outcome
