WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}}
SELECT 'origin' AS side, origin_airport_country_name AS country_name, count(*) AS row_count
FROM enriched
WHERE is_kept AND origin_continent IS NULL AND origin_airport_country_name IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'destination', destination_airport_country_name, count(*)
FROM enriched
WHERE is_kept AND destination_continent IS NULL AND destination_airport_country_name IS NOT NULL
GROUP BY ALL
