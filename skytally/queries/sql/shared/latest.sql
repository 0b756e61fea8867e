-- Each flight as its last detail fetch saw it.
latest AS (
    SELECT
        *,
        origin_airport_iata AS origin,
        destination_airport_iata AS destination,
        time_details.scheduled.departure AS departure,
        time_details.scheduled.arrival AS arrival,
        time_details.actual.departure AS actual_departure,
        time_details.actual.arrival AS actual_arrival
    FROM flights_detailed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC) = 1
),
routed AS (
    FROM latest
    WHERE origin NOT IN ('', 'N/A') AND destination NOT IN ('', 'N/A') AND origin <> destination
)
