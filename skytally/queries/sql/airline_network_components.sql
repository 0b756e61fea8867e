WITH RECURSIVE {{latest}},
links AS (
    SELECT DISTINCT
        airline_iata, unnest([origin, destination]) AS a, unnest([destination, origin]) AS b
    FROM routed
    WHERE airline_iata NOT IN ('', 'N/A')
),
reached(airline_iata, airport, start) AS (
    SELECT airline_iata, a, a FROM links
    UNION
    SELECT r.airline_iata, b, start
    FROM reached r JOIN links l ON l.airline_iata = r.airline_iata AND a = airport
    WHERE start < b
)
SELECT *, count(*) OVER (PARTITION BY airline_iata, component) AS component_size
FROM (SELECT airline_iata, airport, min(start) AS component FROM reached GROUP BY ALL)
