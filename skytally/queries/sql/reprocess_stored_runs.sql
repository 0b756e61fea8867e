WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}},
kept AS (SELECT *, run_ts AS part FROM enriched WHERE is_kept),
airline_list AS (FROM airlines),
airport_list AS (FROM airports),
{{report}}
SELECT part AS run_ts, * EXCLUDE (part) FROM report
