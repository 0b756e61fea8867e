WITH grounded AS (
    SELECT DISTINCT id, run_ts, latitude, longitude
    FROM flights
    WHERE on_ground = 1 AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
sites AS (
    SELECT iata, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lng
    FROM airports
    WHERE iata NOT IN ('', 'N/A') AND abs(lat) <= 90 AND abs(lng) <= 180
),
nearest AS (
    SELECT id, run_ts, iata AS airport, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lat))
        * sin(radians(lng - longitude) / 2) ^ 2
    ))) AS distance_km
    FROM grounded JOIN sites ON lat BETWEEN latitude - 1 AND latitude + 1
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY distance_km, iata) = 1
)
SELECT id, run_ts, airport, distance_km FROM grounded LEFT JOIN nearest USING (id, run_ts)
