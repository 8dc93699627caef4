-- uses: energy_lines
WITH tariffs AS (
    SELECT meter_id, end_date >= DATE '2022-07-01' AS is_new,
           first(tariff ORDER BY end_date DESC, tariff NULLS LAST) AS tariff
    FROM energy_lines
    WHERE meter_id IS NOT NULL AND end_date BETWEEN DATE '2021-07-01' AND DATE '2023-06-30'
    GROUP BY meter_id, is_new
)
SELECT CASE WHEN o.meter_id IS NULL THEN 'joined'
            WHEN n.meter_id IS NULL THEN 'left'
            WHEN o.tariff IS NOT DISTINCT FROM n.tariff THEN 'kept'
            ELSE 'changed' END AS movement,
       o.tariff AS old_tariff, n.tariff AS new_tariff, count(*) AS meter_count
FROM (SELECT * FROM tariffs WHERE NOT is_new) o
FULL JOIN (SELECT * FROM tariffs WHERE is_new) n ON o.meter_id = n.meter_id
GROUP BY movement, old_tariff, new_tariff
