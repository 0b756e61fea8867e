WITH {{entries}},
{{named_codes}},
listings AS (
    SELECT run_ts, doc ->> 'airline_iata' AS airline_iata
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM landed_flights)
    WHERE json_type(doc, '$.id') = 'VARCHAR'
)
SELECT airline_iata, name, count(*) AS positions
FROM listings l
ASOF LEFT JOIN pulls p ON l.run_ts >= p.run_ts
LEFT JOIN named_codes n ON n.code = airline_iata AND n.pull = p.pull
GROUP BY ALL
