WITH airborne AS (
    SELECT DISTINCT id, run_ts, latitude, longitude, altitude::BIGINT AS altitude
    FROM flights
    WHERE on_ground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
pairs AS (
    SELECT a.id, run_ts, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS km
    FROM airborne a JOIN airborne b USING (run_ts)
    WHERE a.id <> b.id AND abs(a.altitude - b.altitude) < 1000
)
SELECT id, run_ts, count(*) AS neighbours, min(km) AS nearest_km
FROM pairs
WHERE km <= 20
GROUP BY id, run_ts
