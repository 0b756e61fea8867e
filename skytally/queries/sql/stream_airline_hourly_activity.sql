SELECT
    date_trunc('hour', run_ts) AS hour_start,
    airline_iata,
    name,
    count(DISTINCT id) AS flights,
    count(DISTINCT (id, run_ts)) AS positions
FROM flights
LEFT JOIN (SELECT code, min(name) AS name FROM airlines GROUP BY code) ON code = airline_iata
WHERE airline_iata NOT IN ('', 'N/A')
GROUP BY ALL
