SELECT DISTINCT
    id,
    run_ts,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(destination_airport_latitude - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(destination_airport_latitude))
        * sin(radians(destination_airport_longitude - longitude) / 2) ^ 2
    ))) AS remaining_km,
    CASE WHEN abs(origin_airport_latitude) <= 90 AND abs(origin_airport_longitude) <= 180 THEN
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(latitude - origin_airport_latitude) / 2) ^ 2
            + cos(radians(origin_airport_latitude)) * cos(radians(latitude))
            * sin(radians(longitude - origin_airport_longitude) / 2) ^ 2
        )))
    END AS flown_km,
    flown_km / nullif(flown_km + remaining_km, 0) AS progress
FROM flights_detailed
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    AND abs(destination_airport_latitude) <= 90 AND abs(destination_airport_longitude) <= 180
