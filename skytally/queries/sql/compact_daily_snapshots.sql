SELECT
    run_ts::DATE AS snapshot_date,
    count(*) AS rows_before,
    count(DISTINCT (id, run_ts)) AS rows_after,
    count(DISTINCT run_ts) AS runs,
    count(DISTINCT id) AS flights
FROM flights
GROUP BY ALL
