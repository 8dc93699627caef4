SELECT * REPLACE (CAST(valid_to AS VARCHAR) AS valid_to)
FROM meter_history
WHERE supply_connected = 'TRUE' AND solar_installed = 'Yes'
