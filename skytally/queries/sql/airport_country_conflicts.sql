WITH details AS (FROM flights_detailed),
{{corrected}},
claims(airport, feed_country) AS (
    SELECT origin_airport_iata, origin_airport_country_name FROM corrected
    UNION ALL
    SELECT destination_airport_iata, destination_airport_country_name FROM corrected
),
directory AS (
    SELECT iata AS airport, list(coalesce(corrected_name, country)) AS listed
    FROM airports LEFT JOIN corrections ON raw_name = country
    WHERE iata NOT IN ('', 'N/A') AND country NOT IN ('', 'N/A')
    GROUP BY iata
)
SELECT airport, feed_country, list_min(listed) AS directory_country, count(*) AS uses
FROM claims JOIN directory USING (airport)
WHERE feed_country NOT IN ('', 'N/A') AND NOT list_contains(listed, feed_country)
GROUP BY ALL
