WITH reports AS (
    SELECT
        *,
        position_time - lag(position_time) OVER (PARTITION BY registration ORDER BY position_time)
            AS gap
    FROM (SELECT DISTINCT id, run_ts, registration, position_time FROM flights)
    WHERE registration NOT IN ('', 'N/A') AND position_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 2700) OVER (PARTITION BY registration ORDER BY position_time)
            AS breaks
    FROM reports
)
SELECT
    registration,
    min(position_time) AS session_start,
    max(position_time) AS session_end,
    count(*) AS reports,
    count(DISTINCT id) AS flights
FROM numbered
GROUP BY registration, breaks
