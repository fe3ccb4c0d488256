SELECT station_id, name, longitude, latitude FROM stations
