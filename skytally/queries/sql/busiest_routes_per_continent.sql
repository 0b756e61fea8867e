WITH {{latest}},
details AS (FROM routed),
{{corrected}},
{{enriched}},
tallies AS (
    SELECT origin_continent, origin, destination, airline_iata, count(*) AS n
    FROM enriched
    WHERE origin_continent IS NOT NULL
    GROUP BY ALL
)
SELECT
    origin_continent,
    row_number() OVER (PARTITION BY origin_continent ORDER BY sum(n) DESC, origin, destination)
        AS route_rank,
    origin AS origin_airport_iata,
    destination AS destination_airport_iata,
    sum(n)::BIGINT AS flights,
    first(airline_iata ORDER BY n DESC, airline_iata) FILTER (airline_iata NOT IN ('', 'N/A'))
        AS leading_airline
FROM tallies
GROUP BY origin_continent, origin, destination
QUALIFY route_rank <= 10
