WITH {{responses}},
{{typed_details}},
{{entries}},
details AS (FROM typed_details),
{{corrected}},
{{enriched}},
kept AS (SELECT *, 0 AS part FROM enriched WHERE is_kept),
airline_list AS (SELECT code, name FROM newest_entries WHERE feed = 'Airlines'),
airport_list AS (SELECT code AS iata, name FROM newest_entries WHERE feed = 'Airports'),
{{report}}
SELECT * EXCLUDE (part) FROM report
