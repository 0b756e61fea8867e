WITH {{responses}},
{{typed_details}}
SELECT
    response_id,
    run_ts,
    CASE WHEN outcome <> 'ok' THEN 'failed' WHEN doc IS NULL THEN 'quarantined' ELSE 'stored' END
        AS status,
    id,
    airline_iata,
    destination_airport_iata,
    time_details.scheduled.arrival AS scheduled_arrival
FROM responses LEFT JOIN typed_details USING (response_id, run_ts)
