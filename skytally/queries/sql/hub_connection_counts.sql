WITH {{latest}},
legs AS (FROM routed WHERE departure > 0 AND arrival > departure)
SELECT
    a.destination AS airport,
    count(*) AS connections,
    count(*) FILTER (a.airline_iata = b.airline_iata AND a.airline_iata NOT IN ('', 'N/A'))
        AS same_airline,
    count(DISTINCT a.id) AS connecting_arrivals
FROM legs a JOIN legs b ON b.origin = a.destination
WHERE b.destination <> a.origin AND b.departure - a.arrival BETWEEN 2700 AND 14400
GROUP BY a.destination
