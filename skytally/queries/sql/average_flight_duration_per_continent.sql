WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT
    origin_continent,
    avg(estimated_flight_duration) FILTER (estimated_flight_duration > 0) AS average_flight_duration
FROM enriched
WHERE is_kept AND origin_continent = destination_continent
GROUP BY origin_continent
