-- Each flight's track points, with the time and distance from the point before.
points AS (
    FROM flights
    WHERE position_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY id, position_time ORDER BY run_ts DESC) = 1
),
paired AS (
    SELECT
        *,
        lag(position_time) OVER track AS previous_time,
        lag(latitude) OVER track AS previous_latitude,
        lag(longitude) OVER track AS previous_longitude
    FROM points
    WINDOW track AS (PARTITION BY id ORDER BY position_time)
),
steps AS (
    SELECT *, CASE WHEN previous_time IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1,
        sin(radians(latitude - previous_latitude) / 2) ^ 2
        + cos(radians(previous_latitude)) * cos(radians(latitude))
        * sin(radians(longitude - previous_longitude) / 2) ^ 2
    ))) END AS distance_km
    FROM paired
)
