SELECT
    id, run_ts, position_time, latitude, longitude, altitude, on_ground,
    airline_iata, origin_airport_iata, destination_airport_iata
FROM flights
WHERE run_ts = (SELECT max(run_ts) FROM flights)
