WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT
    run_ts::DATE AS snapshot_date,
    origin_continent,
    airline_iata,
    count(DISTINCT id) AS number_of_flights
FROM enriched
WHERE is_kept AND origin_continent = destination_continent
GROUP BY snapshot_date, origin_continent, airline_iata
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date, origin_continent ORDER BY number_of_flights DESC, airline_iata
)
