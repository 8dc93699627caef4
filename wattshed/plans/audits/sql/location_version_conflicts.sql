WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS version_no,
           (expires_on = DATE '9999-12-31') IS TRUE AS is_open, (current_flag = 'Y') IS TRUE AS is_flagged
    FROM (SELECT DISTINCT * FROM meter_locations WHERE meter_id IS NOT NULL)
), pairs AS (
    SELECT meter_id, count(*) AS pair_count
    FROM versions a JOIN versions b USING (meter_id)
    WHERE a.version_no < b.version_no AND a.effective_on <= a.expires_on AND b.effective_on <= b.expires_on
      AND a.effective_on <= b.expires_on AND b.effective_on <= a.expires_on
    GROUP BY meter_id
)
SELECT meter_id, count(DISTINCT (lat, lon)) FILTER (is_open AND is_flagged) AS current_points,
       count(*) FILTER (is_open <> is_flagged) AS marker_mismatches, coalesce(max(pair_count), 0) AS overlapping_pairs
FROM versions LEFT JOIN pairs USING (meter_id)
GROUP BY meter_id
HAVING current_points <> 1 OR marker_mismatches > 0 OR overlapping_pairs > 0
