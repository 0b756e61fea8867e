WITH {{steps}}
SELECT
    id,
    position_time,
    previous_time,
    distance_km,
    distance_km / ((position_time - previous_time) / 3600) AS speed_kmh
FROM steps
WHERE speed_kmh > 1500
