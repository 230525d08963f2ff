SELECT * FROM dim_vehicle
