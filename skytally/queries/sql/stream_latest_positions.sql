SELECT id, position_time, run_ts, latitude, longitude, altitude, on_ground
FROM flights
WHERE position_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position_time DESC, run_ts DESC) = 1
