WITH details AS (FROM flights_detailed),
{{corrected}},
counts AS (
    SELECT airline_iata AS code, count(*) AS number_of_flights
    FROM corrected
    WHERE is_kept AND airline_iata <> 'N/A'
    GROUP BY ALL
)
SELECT name, number_of_flights
FROM counts JOIN airlines USING (code)
ORDER BY number_of_flights DESC
