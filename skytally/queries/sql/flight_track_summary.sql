WITH {{steps}}
SELECT
    id,
    count(*) AS points,
    min(position_time) AS first_time,
    max(position_time) AS last_time,
    coalesce(sum(distance_km), 0) AS track_km,
    max(position_time - previous_time) AS longest_gap,
    max(altitude) AS max_altitude
FROM steps
GROUP BY id
