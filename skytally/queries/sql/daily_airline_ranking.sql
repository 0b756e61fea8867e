WITH ranks AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY flights DESC) AS day_rank
    FROM (
        SELECT run_ts::DATE AS snapshot_date, airline_iata, count(DISTINCT id) AS flights
        FROM flights
        WHERE airline_iata NOT IN ('', 'N/A')
        GROUP BY ALL
    )
)
SELECT
    r.snapshot_date,
    r.airline_iata,
    (SELECT min(name) FROM airlines WHERE code = r.airline_iata) AS name,
    r.flights,
    r.day_rank,
    p.day_rank AS previous_rank
FROM ranks r
LEFT JOIN ranks p ON p.airline_iata = r.airline_iata AND p.snapshot_date = r.snapshot_date - 1
