WITH sightings AS (
    SELECT *, dense_rank() OVER (ORDER BY run_ts) AS run
    FROM (SELECT DISTINCT id, run_ts FROM flights)
),
runs AS (
    SELECT
        run_ts,
        count(*) AS listed,
        count(*) FILTER (absence = 1) AS stayed,
        count(*) FILTER (absence > 1) AS returned
    FROM (SELECT *, run - lag(run) OVER (PARTITION BY id ORDER BY run) AS absence FROM sightings)
    GROUP BY run_ts
)
SELECT
    run_ts,
    listed,
    stayed,
    listed - stayed AS appeared,
    returned,
    lag(listed, 1, 0) OVER (ORDER BY run_ts) - stayed AS vanished
FROM runs
