WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT origin_continent, airline_iata, count(*) AS number_of_flights
FROM enriched
WHERE is_kept AND origin_continent = destination_continent
GROUP BY origin_continent, airline_iata
QUALIFY row_number() OVER (PARTITION BY origin_continent ORDER BY count(*) DESC, airline_iata) = 1
ORDER BY origin_continent
