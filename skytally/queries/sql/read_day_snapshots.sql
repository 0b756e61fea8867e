SELECT
    id, run_ts, airline_iata, aircraft_model, registration,
    origin_airport_iata, destination_airport_iata, time_details
FROM flights_detailed
WHERE run_ts::DATE = DATE '2024-02-29'
