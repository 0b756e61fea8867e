WITH {{latest}},
{{responses}},
{{typed_details}},
candidates AS (FROM latest UNION ALL BY NAME FROM typed_details)
SELECT
    id,
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM latest) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    run_ts,
    airline_iata,
    registration,
    destination_airport_iata,
    time_details.scheduled.arrival AS scheduled_arrival,
    time_details.actual.arrival AS actual_arrival
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, response_id DESC NULLS FIRST) = 1
