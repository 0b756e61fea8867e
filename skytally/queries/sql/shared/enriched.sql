-- The rows of `corrected` with their continents and the country of their aircraft.
enriched AS (
    SELECT
        f.*,
        o.continent AS origin_continent,
        d.continent AS destination_continent,
        (
            SELECT arg_max(nation, length(prefix))
            FROM registration_prefixes
            WHERE f.registration <> 'N/A' AND starts_with(f.registration, prefix)
        ) AS aircraft_country
    FROM corrected f
    LEFT JOIN countries o ON o.country = origin_airport_country_name
    LEFT JOIN countries d ON d.country = destination_airport_country_name
)
