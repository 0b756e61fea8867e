WITH RECURSIVE {{latest}},
legs AS (FROM routed WHERE departure > 0 AND arrival > departure),
busiest AS (SELECT origin AS hub FROM legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
landings(airport, hub, landed) AS (
    SELECT destination, hub, arrival
    FROM legs JOIN busiest ON origin = hub
    WHERE departure >= epoch(DATE '2024-02-26')
    UNION
    SELECT destination, hub, min(arrival)
    FROM landings JOIN legs ON origin = airport AND departure >= landed + 2700
    GROUP BY destination, hub
)
SELECT airport, hub, min(landed) AS earliest_arrival FROM landings WHERE airport <> hub GROUP BY ALL
