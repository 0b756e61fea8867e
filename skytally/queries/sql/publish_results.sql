WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}},
kept AS (SELECT *, 0 AS part FROM enriched WHERE is_kept),
airline_list AS (FROM airlines),
airport_list AS (FROM airports),
{{report}}
SELECT * EXCLUDE (part) FROM report
