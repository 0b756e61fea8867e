-- The accepted `responses` as typed rows.
typed_details AS (
    SELECT
        response_id,
        run_ts,
        doc ->> 'id' AS id,
        doc ->> 'airline_iata' AS airline_iata,
        doc ->> 'aircraft_model' AS aircraft_model,
        doc ->> 'registration' AS registration,
        try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude,
        try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
        doc ->> 'origin_airport_iata' AS origin_airport_iata,
        doc ->> 'origin_airport_country_code' AS origin_airport_country_code,
        doc ->> 'origin_airport_country_name' AS origin_airport_country_name,
        try_cast(doc ->> 'origin_airport_latitude' AS DOUBLE) AS origin_airport_latitude,
        try_cast(doc ->> 'origin_airport_longitude' AS DOUBLE) AS origin_airport_longitude,
        doc ->> 'destination_airport_iata' AS destination_airport_iata,
        doc ->> 'destination_airport_country_code' AS destination_airport_country_code,
        doc ->> 'destination_airport_country_name' AS destination_airport_country_name,
        try_cast(doc ->> 'destination_airport_latitude' AS DOUBLE) AS destination_airport_latitude,
        try_cast(doc ->> 'destination_airport_longitude' AS DOUBLE)
            AS destination_airport_longitude,
        CASE WHEN json_type(times) = 'OBJECT' THEN {
            scheduled: CASE WHEN json_type(times, '$.scheduled') = 'OBJECT' THEN {
                departure: try_cast(
                    regexp_extract(times ->> '$.scheduled.departure', '^-?\d+$') AS BIGINT
                ),
                arrival:
                    try_cast(regexp_extract(times ->> '$.scheduled.arrival', '^-?\d+$') AS BIGINT)
            } END,
            actual: CASE WHEN json_type(times, '$.actual') = 'OBJECT' THEN {
                departure:
                    try_cast(regexp_extract(times ->> '$.actual.departure', '^-?\d+$') AS BIGINT),
                arrival:
                    try_cast(regexp_extract(times ->> '$.actual.arrival', '^-?\d+$') AS BIGINT)
            } END
        } END AS time_details,
        CASE WHEN json_type(doc, '$.trail') = 'ARRAY' THEN [
            CASE WHEN json_type(point) = 'OBJECT' THEN {
                ts: try_cast(regexp_extract(point ->> 'ts', '^-?\d+$') AS BIGINT),
                lat: try_cast(point ->> 'lat' AS DOUBLE),
                lng: try_cast(point ->> 'lng' AS DOUBLE),
                alt: try_cast(regexp_extract(point ->> 'alt', '^-?\d+$') AS INTEGER)
            } END
            FOR point IN json_extract(doc, '$.trail[*]')
        ] END AS trail
    FROM (SELECT *, json_extract(doc, '$.time_details') AS times FROM responses)
    WHERE doc IS NOT NULL
)
