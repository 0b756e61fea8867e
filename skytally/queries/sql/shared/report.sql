-- The seven results for each `part` of `kept`, with `airline_list` and `airport_list`.
report(part, result_name, label, item, value) AS (
    SELECT part, 'most_active_airline', name, NULL::VARCHAR, flights::DOUBLE
    FROM (SELECT part, airline_iata AS code, count(*) AS flights FROM kept GROUP BY ALL)
    JOIN airline_list USING (code)
    WHERE code <> 'N/A'
    UNION ALL
    SELECT part, 'top_regional_airline_per_continent', origin_continent, airline_iata, count(*)
    FROM kept
    WHERE origin_continent = destination_continent
    GROUP BY part, origin_continent, airline_iata
    QUALIFY 1 = row_number() OVER (
        PARTITION BY part, origin_continent ORDER BY count(*) DESC, airline_iata
    )
    UNION ALL
    SELECT part, 'longest_ongoing_flight', id, name, estimated_flight_duration
    FROM kept LEFT JOIN airline_list ON code = airline_iata
    QUALIFY 1 = row_number() OVER (
        PARTITION BY part ORDER BY estimated_flight_duration DESC NULLS LAST, id, name NULLS LAST
    )
    UNION ALL
    SELECT
        part, 'average_flight_duration_per_continent', origin_continent, NULL,
        avg(estimated_flight_duration) FILTER (estimated_flight_duration > 0)
    FROM kept
    WHERE origin_continent = destination_continent
    GROUP BY part, origin_continent
    UNION ALL
    SELECT part, 'most_active_aircraft_manufacturer', aircraft_manufacturer, NULL, count(*)
    FROM kept
    WHERE aircraft_manufacturer <> 'N/A'
    GROUP BY part, aircraft_manufacturer
    UNION ALL
    SELECT part, 'top_3_aircrafts_per_country', aircraft_country, aircraft_model, count(*)
    FROM kept
    WHERE aircraft_country IS NOT NULL
    GROUP BY part, aircraft_country, aircraft_model
    QUALIFY 3 >= row_number() OVER (
        PARTITION BY part, aircraft_country ORDER BY count(*) DESC, aircraft_model
    )
    UNION ALL
    SELECT
        part, 'airport_with_max_diff_departure_arrival', name, NULL,
        abs(departures - coalesce(arrivals, 0))
    FROM (SELECT part, origin_airport_iata AS iata, count(*) AS departures FROM kept GROUP BY ALL)
    LEFT JOIN (
        SELECT part, destination_airport_iata AS iata, count(*) AS arrivals FROM kept GROUP BY ALL
    ) USING (part, iata)
    JOIN airport_list USING (iata)
)
