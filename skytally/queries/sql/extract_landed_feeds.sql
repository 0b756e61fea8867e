WITH {{responses}},
records(dataset, run_ts, is_accepted) AS (
    SELECT 'Flights', run_ts, json_type(try_cast(body AS JSON), '$.id') = 'VARCHAR'
    FROM landed_flights
    UNION ALL
    SELECT 'Flights_detailed', run_ts, doc IS NOT NULL FROM responses WHERE outcome = 'ok'
    UNION ALL
    SELECT feed, run_ts, json_type(try_cast(body AS JSON)) = 'OBJECT'
    FROM landed_directories
    WHERE feed IN ('Airports', 'Airlines')
)
SELECT
    dataset,
    run_ts,
    count(*) AS delivered,
    count(*) FILTER (is_accepted) AS written,
    delivered - written AS rejected
FROM records
GROUP BY dataset, run_ts
