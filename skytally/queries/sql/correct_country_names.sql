WITH details AS (FROM flights_detailed),
{{corrected}},
names AS (
    SELECT unnest([origin_airport_country_name, destination_airport_country_name]) AS raw_name
    FROM details
)
SELECT raw_name, coalesce(c.corrected_name, raw_name) AS corrected_name, count(*) AS uses
FROM names LEFT JOIN corrections c USING (raw_name)
WHERE raw_name IS NOT NULL
GROUP BY ALL
