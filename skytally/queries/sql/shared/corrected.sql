-- The rows of `details` with corrected country names and the columns that need no lookup.
corrections(raw_name, corrected_name) AS (
    VALUES
        ('Antigua And Barbuda', 'Antigua and Barbuda'),
        ('Curacao', 'Curaçao'),
        ('Democratic Republic Of The Congo', 'Congo, The Democratic Republic of the'),
        ('Reunion', 'Réunion'),
        ('Saint Vincent And The Grenadines', 'Saint Vincent and the Grenadines')
),
corrected AS (
    SELECT
        f.* REPLACE (
            coalesce(o.corrected_name, origin_airport_country_name) AS origin_airport_country_name,
            coalesce(d.corrected_name, destination_airport_country_name)
                AS destination_airport_country_name
        ),
        split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer,
        time_details.scheduled.arrival - time_details.scheduled.departure
            AS estimated_flight_duration,
        airline_iata IS NOT NULL
            AND aircraft_model IS NOT NULL
            AND origin_airport_country_code IS NOT NULL
            AND destination_airport_country_code IS NOT NULL AS is_kept
    FROM details f
    LEFT JOIN corrections o ON o.raw_name = origin_airport_country_name
    LEFT JOIN corrections d ON d.raw_name = destination_airport_country_name
)
