WITH {{latest}},
details AS (FROM latest),
{{corrected}},
{{enriched}}
SELECT
    coalesce(o, 'All') AS origin_continent,
    coalesce(d, 'All') AS destination_continent,
    count(*) AS flights,
    count(DISTINCT airline_iata) FILTER (airline_iata NOT IN ('', 'N/A')) AS airlines,
    avg(seconds) FILTER (seconds > 0) AS average_duration
FROM (
    SELECT
        coalesce(origin_continent, 'Unknown') AS o,
        coalesce(destination_continent, 'Unknown') AS d,
        airline_iata,
        estimated_flight_duration AS seconds
    FROM enriched
)
GROUP BY CUBE (o, d)
