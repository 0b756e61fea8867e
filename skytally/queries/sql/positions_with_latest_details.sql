SELECT
    f.id,
    f.run_ts,
    d.run_ts AS detail_run_ts,
    d.aircraft_model,
    d.destination_airport_iata,
    d.time_details.scheduled.arrival AS scheduled_arrival
FROM (SELECT DISTINCT id, run_ts FROM flights) f
ASOF LEFT JOIN flights_detailed d ON f.id = d.id AND f.run_ts >= d.run_ts
