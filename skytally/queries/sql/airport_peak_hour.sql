WITH {{latest}},
hours AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY airport ORDER BY moment RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
        ) AS in_hour
    FROM (
        SELECT unnest([origin, destination]) AS airport, unnest([departure, arrival]) AS moment
        FROM latest
    )
    WHERE airport NOT IN ('', 'N/A') AND moment > 0
)
SELECT
    airport,
    count(*) AS movements,
    max(in_hour) AS peak_movements,
    first(moment ORDER BY in_hour DESC, moment) AS peak_start
FROM hours
GROUP BY airport
