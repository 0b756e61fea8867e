WITH uses AS (
    SELECT 'airline' AS kind, airline_iata AS code, id FROM flights
    UNION SELECT 'airport', origin_airport_iata, id FROM flights
    UNION SELECT 'airport', destination_airport_iata, id FROM flights
),
listed AS (
    SELECT 'airline' AS kind, code, count(*) AS n FROM airlines GROUP BY ALL
    UNION ALL SELECT 'airport', iata, count(*) FROM airports GROUP BY ALL
)
SELECT kind, code, coalesce(n, 0) AS listings, count(*) AS flights
FROM uses LEFT JOIN listed USING (kind, code)
WHERE code NOT IN ('', 'N/A') AND listings <> 1
GROUP BY ALL
