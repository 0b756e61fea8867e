WITH cells AS (
    SELECT DISTINCT
        id,
        run_ts,
        unnest([
            'destination_airport_iata', 'registration', 'scheduled_departure', 'scheduled_arrival'
        ]) AS field,
        unnest([
            destination_airport_iata,
            registration,
            time_details.scheduled.departure::VARCHAR,
            time_details.scheduled.arrival::VARCHAR
        ]) AS new_value
    FROM flights_detailed
)
SELECT id, run_ts, field, lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY id, field ORDER BY run_ts)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
