WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT
    run_ts,
    count(*) AS row_count,
    count(DISTINCT id) AS flights,
    count(origin_continent || destination_continent) AS with_continents,
    count(aircraft_country) AS with_aircraft_country
FROM enriched
WHERE is_kept
GROUP BY run_ts
