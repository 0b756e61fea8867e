WITH details AS (FROM flights_detailed),
{{corrected}},
names AS (
    SELECT unnest([origin_airport_country_name, destination_airport_country_name]) AS country_name
    FROM corrected
)
SELECT country_name FROM names WHERE country_name IS NOT NULL
EXCEPT
SELECT country FROM countries
