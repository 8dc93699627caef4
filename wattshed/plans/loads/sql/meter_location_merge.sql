WITH counting AS (
    SELECT *
    FROM location_updates
    WHERE meter_id IS NOT NULL AND change_type IN ('MOVE', 'RETIRE') AND effective_on > DATE '2023-08-31'
    QUALIFY row_number() OVER (PARTITION BY meter_id, effective_on ORDER BY received_at DESC, update_id DESC) = 1
), versions AS (
    SELECT meter_id, substation_id, lat, lon, effective_on, expires_on, current_flag,
           CASE WHEN expires_on = DATE '9999-12-31' AND current_flag = 'Y'
                THEN (SELECT min(u.effective_on) FROM counting u WHERE u.meter_id = l.meter_id) END AS replaced_on
    FROM meter_locations l
    UNION ALL
    SELECT meter_id, substation_id, lat, lon, effective_on, DATE '9999-12-31', 'Y',
           (SELECT min(u.effective_on) FROM counting u
            WHERE u.meter_id = m.meter_id AND u.effective_on > m.effective_on)
    FROM counting m
    WHERE change_type = 'MOVE'
)
SELECT meter_id, substation_id, lat, lon, effective_on,
       CAST(coalesce(replaced_on - 1, expires_on) AS VARCHAR) AS expires_on,
       CASE WHEN replaced_on IS NULL THEN current_flag ELSE 'N' END AS current_flag
FROM versions
