WITH {{latest}},
flown AS (
    SELECT DISTINCT registration, actual_departure AS up, actual_arrival AS down
    FROM latest
    WHERE registration NOT IN ('', 'N/A') AND up > 0 AND down - up BETWEEN 1 AND 86400
),
starts AS (
    SELECT DISTINCT registration, up FROM flown f
    WHERE NOT EXISTS (FROM flown WHERE registration = f.registration AND up < f.up AND f.up <= down)
),
spells AS (
    SELECT s.registration, s.up, max(f.down) AS down
    FROM flown f ASOF JOIN starts s ON f.registration = s.registration AND f.up >= s.up
    GROUP BY ALL
),
days AS (
    SELECT registration, unnest(range(min(up) // 86400 * 86400, max(down), 86400)) AS midnight
    FROM spells
    GROUP BY registration
)
SELECT
    registration,
    DATE '1970-01-01' + (midnight // 86400)::INTEGER AS flight_date,
    sum(greatest(0, least(down, midnight + 86400) - greatest(up, midnight)))::BIGINT
        AS airborne_seconds,
    count(*) FILTER (up - midnight BETWEEN 0 AND 86399) AS departures
FROM days JOIN spells USING (registration)
GROUP BY registration, midnight
