WITH {{latest}},
linked AS (
    SELECT id, min(id) OVER (PARTITION BY registration, origin, departure) AS first_id
    FROM latest
    WHERE registration NOT IN ('', 'N/A') AND origin NOT IN ('', 'N/A') AND departure > 0
),
sightings AS (
    SELECT
        *,
        coalesce(first_id, id) AS trip_id,
        row_number() OVER (ORDER BY run_ts DESC, is_listing, id) AS age
    FROM (
        SELECT *, true AS is_listing FROM flights
        UNION ALL BY NAME
        SELECT *, false AS is_listing FROM flights_detailed
    )
    LEFT JOIN linked USING (id)
),
facts AS (
    SELECT
        trip_id,
        arg_min(airline_iata, age) FILTER (airline_iata NOT IN ('', 'N/A')) AS airline,
        arg_min(registration, age) FILTER (registration NOT IN ('', 'N/A')) AS aircraft,
        arg_min(origin_airport_iata, age) FILTER (origin_airport_iata NOT IN ('', 'N/A')) AS origin,
        arg_min(destination_airport_iata, age) FILTER (destination_airport_iata NOT IN ('', 'N/A'))
            AS destination,
        arg_min(time_details.actual.departure, age) FILTER (time_details.actual.departure > 0)
            AS actual_departure,
        arg_min(time_details.actual.arrival, age) FILTER (time_details.actual.arrival > 0)
            AS actual_arrival,
        count(DISTINCT run_ts) FILTER (is_listing) AS listed_runs
    FROM sightings
    GROUP BY trip_id
)
SELECT
    trip_id,
    airline AS airline_iata,
    (SELECT min(name) FROM airlines WHERE code = airline) AS airline_name,
    aircraft AS registration,
    (
        SELECT arg_min(s.aircraft_model, age) FROM sightings s
        WHERE s.registration = aircraft AND s.aircraft_model NOT IN ('', 'N/A')
    ) AS aircraft_model,
    origin AS origin_airport_iata,
    (SELECT min(name) FROM airports WHERE iata = origin) AS origin_name,
    destination AS destination_airport_iata,
    (SELECT min(name) FROM airports WHERE iata = destination) AS destination_name,
    actual_departure,
    actual_arrival,
    listed_runs
FROM facts
