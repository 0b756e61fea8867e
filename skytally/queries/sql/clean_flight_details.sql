WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT
    id, airline_iata, origin_airport_country_code, destination_airport_country_code,
    latitude, longitude, destination_airport_latitude, destination_airport_longitude,
    aircraft_manufacturer, aircraft_model, registration, time_details,
    origin_airport_iata, destination_airport_iata,
    origin_airport_country_name, destination_airport_country_name,
    origin_continent, destination_continent, estimated_flight_duration, aircraft_country
FROM enriched
WHERE is_kept
