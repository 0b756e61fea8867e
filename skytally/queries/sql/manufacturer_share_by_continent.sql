WITH {{latest}},
details AS (FROM latest),
{{corrected}},
{{enriched}}
SELECT
    origin_continent,
    aircraft_manufacturer,
    count(*) AS flights,
    count(DISTINCT registration) FILTER (registration NOT IN ('', 'N/A')) AS aircraft,
    count(*) / sum(count(*)) OVER (PARTITION BY origin_continent) AS share
FROM enriched
WHERE aircraft_manufacturer NOT IN ('', 'N/A') AND origin_continent IS NOT NULL
GROUP BY origin_continent, aircraft_manufacturer
