WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT
    aircraft_country,
    aircraft_model,
    count(*) AS count,
    row_number() OVER (
        PARTITION BY aircraft_country ORDER BY count(*) DESC, aircraft_model
    )::INTEGER AS rank
FROM enriched
WHERE is_kept AND aircraft_country IS NOT NULL
GROUP BY aircraft_country, aircraft_model
QUALIFY rank <= 3
