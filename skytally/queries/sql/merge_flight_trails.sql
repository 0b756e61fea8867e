WITH points AS (
    SELECT id, point.*
    FROM (
        SELECT id, run_ts, unnest(trail) AS point, generate_subscripts(trail, 1) AS place
        FROM flights_detailed
    )
    WHERE point.ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, point.ts ORDER BY run_ts DESC, place) = 1
)
SELECT id, ts, row_number() OVER (PARTITION BY id ORDER BY ts) AS point_number, lat, lng, alt
FROM points
