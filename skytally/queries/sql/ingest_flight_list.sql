SELECT
    line_id,
    run_ts,
    doc ->> 'id' AS id,
    try_cast(regexp_extract(doc ->> 'position_time', '^-?\d+$') AS BIGINT) AS position_time,
    try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
    try_cast(regexp_extract(doc ->> 'altitude', '^-?\d+$') AS INTEGER) AS altitude,
    try_cast(regexp_extract(doc ->> 'ground_speed', '^-?\d+$') AS INTEGER) AS ground_speed,
    try_cast(regexp_extract(doc ->> 'vertical_speed', '^-?\d+$') AS INTEGER) AS vertical_speed,
    try_cast(regexp_extract(doc ->> 'heading', '^-?\d+$') AS INTEGER) AS heading,
    try_cast(regexp_extract(doc ->> 'on_ground', '^-?\d+$') AS INTEGER) AS on_ground,
    doc ->> 'squawk' AS squawk,
    doc ->> 'icao_24bit' AS icao_24bit,
    doc ->> 'aircraft_code' AS aircraft_code,
    doc ->> 'registration' AS registration,
    doc ->> 'airline_iata' AS airline_iata,
    doc ->> 'flight_number' AS flight_number,
    doc ->> 'callsign' AS callsign,
    doc ->> 'origin_airport_iata' AS origin_airport_iata,
    doc ->> 'destination_airport_iata' AS destination_airport_iata
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM landed_flights)
WHERE json_type(doc, '$.id') = 'VARCHAR'
