WITH records(dataset, run_ts, body) AS (
    SELECT 'Flights', run_ts, body FROM landed_flights
    UNION ALL
    SELECT 'Flights_detailed', run_ts, body
    FROM (SELECT DISTINCT * FROM landed_details WHERE outcome = 'ok')
    UNION ALL
    SELECT if(feed IN ('Airports', 'Airlines'), feed, 'Unknown_directories'), run_ts, body
    FROM landed_directories
)
SELECT
    dataset,
    run_ts::DATE AS snapshot_date,
    CASE
        WHEN dataset = 'Unknown_directories' THEN 'unknown feed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
        WHEN dataset LIKE 'Flights%' AND json_type(doc, '$.id') IS DISTINCT FROM 'VARCHAR'
            THEN 'no string id'
    END AS reason,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN regexp_matches(body, '^\s*$') THEN 'blank'
        WHEN regexp_matches(body, '^\s*<') THEN 'markup'
        WHEN regexp_matches(body, '^\s*\{') THEN 'object'
        ELSE 'other'
    END AS shape,
    count(*) AS records
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM records)
WHERE reason IS NOT NULL
GROUP BY ALL
