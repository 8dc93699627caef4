-- uses: energy_lines
SELECT meter_id, first(tariff ORDER BY end_date DESC, tariff NULLS LAST) AS tariff
FROM energy_lines
WHERE end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'
GROUP BY meter_id
