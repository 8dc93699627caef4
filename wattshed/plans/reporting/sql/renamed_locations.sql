SELECT meter_id AS nmi, lat, lon AS long FROM meter_locations
