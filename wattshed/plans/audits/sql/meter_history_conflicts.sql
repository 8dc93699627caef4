-- uses: report_days
WITH versions AS (
    SELECT *, min(valid_from) OVER meter AS known_from, max(valid_to) OVER meter AS known_to
    FROM (SELECT DISTINCT * FROM meter_history WHERE meter_id IS NOT NULL AND valid_from <= valid_to)
    WINDOW meter AS (PARTITION BY meter_id)
), covered AS (
    SELECT meter_id, count(*) FILTER (the_day BETWEEN valid_from AND valid_to) AS version_count,
           count(DISTINCT (supply_connected, solar_installed))
               FILTER (the_day BETWEEN valid_from AND valid_to) AS statuses
    FROM versions JOIN report_days ON the_day BETWEEN known_from AND known_to
    GROUP BY meter_id, the_day
)
SELECT meter_id, count(*) FILTER (version_count > 1) AS overlap_days, count(*) FILTER (statuses > 1) AS conflict_days,
       count(*) FILTER (version_count = 0) AS gap_days
FROM covered
GROUP BY meter_id
HAVING overlap_days + gap_days > 0
