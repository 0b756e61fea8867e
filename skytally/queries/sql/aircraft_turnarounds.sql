WITH {{latest}}
SELECT
    id,
    registration,
    lag(id) OVER rotation AS previous_id,
    coalesce(origin NOT IN ('', 'N/A') AND origin = lag(destination) OVER rotation, false)
        AS connected,
    CASE WHEN connected AND lag(actual_arrival) OVER rotation > 0 THEN
        actual_departure - lag(actual_arrival) OVER rotation
    END AS ground_seconds
FROM latest
WHERE registration NOT IN ('', 'N/A') AND actual_departure > 0
WINDOW rotation AS (PARTITION BY registration ORDER BY actual_departure, id)
QUALIFY previous_id IS NOT NULL
