WITH {{latest}},
used AS (
    FROM latest WHERE airline_iata NOT IN ('', 'N/A') AND departure > 0 AND arrival > departure
),
loads AS (
    SELECT a.airline_iata, a.id, a.departure, count(*) AS under_way
    FROM used a JOIN used b USING (airline_iata)
    WHERE b.departure <= a.departure AND a.departure < b.arrival
    GROUP BY ALL
)
SELECT
    airline_iata,
    count(*) AS flights,
    max(under_way) AS peak_flights,
    first(departure ORDER BY under_way DESC, departure) AS peak_time
FROM loads
GROUP BY airline_iata
