WITH {{latest}},
lengths AS (
    SELECT *, round(2 * 6371 * asin(sqrt(least(1,
        sin(radians(destination_airport_latitude - origin_airport_latitude) / 2) ^ 2
        + cos(radians(origin_airport_latitude)) * cos(radians(destination_airport_latitude))
        * sin(radians(destination_airport_longitude - origin_airport_longitude) / 2) ^ 2
    ))))::BIGINT AS distance_km
    FROM latest
    WHERE airline_iata NOT IN ('', 'N/A')
        AND abs(origin_airport_latitude) <= 90 AND abs(origin_airport_longitude) <= 180
        AND abs(destination_airport_latitude) <= 90 AND abs(destination_airport_longitude) <= 180
)
SELECT
    airline_iata,
    id,
    origin_airport_iata,
    destination_airport_iata,
    distance_km,
    sum(distance_km) OVER (PARTITION BY airline_iata)::BIGINT AS total_km
FROM lengths
QUALIFY row_number() OVER (PARTITION BY airline_iata ORDER BY distance_km DESC, id) = 1
