WITH RECURSIVE {{latest}},
busiest(hub) AS (SELECT origin FROM routed GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
-- Every airport within `step` legs, for as long as a step reaches a new one.
reached(airport, legs, step) AS (
    SELECT hub, 0, 0 FROM busiest
    UNION ALL
    SELECT stop, min(if(stop = airport, legs, legs + 1)), step + 1
    FROM (
        SELECT *, unnest([airport, destination]) AS stop
        FROM (FROM reached QUALIFY max(legs) OVER () = step)
        LEFT JOIN (SELECT DISTINCT origin, destination FROM routed) ON origin = airport
    )
    WHERE stop IS NOT NULL
    GROUP BY stop, step
)
SELECT airport, (SELECT hub FROM busiest) AS hub, min(legs) AS legs
FROM (SELECT DISTINCT unnest([origin, destination]) AS airport FROM routed)
LEFT JOIN reached USING (airport)
GROUP BY airport
