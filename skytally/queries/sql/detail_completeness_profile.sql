SELECT
    run_ts::DATE AS snapshot_date,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_values,
    count(*) FILTER (cell = 'N/A') AS sentinel_values,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_values,
    count(DISTINCT cell) FILTER (NOT regexp_full_match(cell, ' *|N/A')) AS distinct_values
FROM flights_detailed UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (
        airline_iata, aircraft_model, registration,
        origin_airport_iata, origin_airport_country_code, origin_airport_country_name,
        destination_airport_iata, destination_airport_country_code, destination_airport_country_name
    )
)
GROUP BY ALL
