SELECT * FROM meter_locations WHERE expires_on = DATE '9999-12-31' AND current_flag = 'Y'
