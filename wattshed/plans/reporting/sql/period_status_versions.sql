SELECT * REPLACE (CAST(valid_to AS VARCHAR) AS valid_to)
FROM meter_history h
WHERE h.valid_from <= DATE '2023-06-30' AND h.valid_to >= DATE '2022-07-01'
