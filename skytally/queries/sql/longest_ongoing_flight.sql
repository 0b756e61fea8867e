WITH details AS (FROM flights_detailed),
{{corrected}}
SELECT
    id,
    estimated_flight_duration,
    name,
    origin_airport_country_name,
    destination_airport_country_name
FROM corrected LEFT JOIN airlines ON code = airline_iata
WHERE is_kept
ORDER BY 2 DESC NULLS LAST, 1, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST
LIMIT 1
