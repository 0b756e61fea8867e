WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT DISTINCT
    id, run_ts, aircraft_manufacturer, origin_continent, destination_continent,
    estimated_flight_duration, aircraft_country
FROM enriched
WHERE is_kept
