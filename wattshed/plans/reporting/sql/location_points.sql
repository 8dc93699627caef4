SELECT meter_id,
       CASE WHEN isfinite(lon) AND isfinite(lat) THEN lon END AS x,
       CASE WHEN isfinite(lon) AND isfinite(lat) THEN lat END AS y
FROM meter_locations
