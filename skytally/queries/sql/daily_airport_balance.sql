WITH {{latest}},
days AS (
    SELECT
        airport,
        run_ts::DATE AS snapshot_date,
        count(*) FILTER (leaves) AS departures,
        count(*) FILTER (NOT leaves) AS arrivals
    FROM (
        SELECT run_ts, unnest([origin, destination]) AS airport, unnest([true, false]) AS leaves
        FROM latest
    )
    WHERE airport NOT IN ('', 'N/A')
    GROUP BY ALL
)
SELECT
    airport,
    snapshot_date,
    (SELECT min(name) FROM airports WHERE iata = airport) AS name,
    departures,
    arrivals,
    sum(departures - arrivals) OVER (PARTITION BY airport ORDER BY snapshot_date)::BIGINT
        AS running_balance
FROM days
