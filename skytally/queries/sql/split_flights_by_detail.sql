SELECT
    id,
    id IN (SELECT id FROM flights_detailed) AS has_details,
    count(DISTINCT run_ts) AS listed_runs,
    max(run_ts) AS last_run_ts
FROM flights
GROUP BY id
