SELECT
    id,
    run_ts,
    concat_ws(
        ',',
        if(airline_iata IS NULL, 'airline_iata', NULL),
        if(origin_airport_country_code IS NULL, 'origin_airport_country_code', NULL),
        if(destination_airport_country_code IS NULL, 'destination_airport_country_code', NULL),
        if(aircraft_model IS NULL, 'aircraft_model', NULL)
    ) AS missing_columns
FROM flights_detailed
WHERE missing_columns <> ''
