WITH details AS (FROM flights_detailed),
{{corrected}},
{{enriched}},
planes AS (
    FROM enriched
    WHERE registration NOT IN ('', 'N/A')
        AND airline_iata NOT IN ('', 'N/A')
        AND aircraft_model NOT IN ('', 'N/A')
    QUALIFY row_number() OVER (PARTITION BY registration ORDER BY run_ts DESC, id) = 1
),
tallied AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY airline_iata, aircraft_model) AS of_model,
        count(aircraft_country) OVER (PARTITION BY airline_iata, aircraft_country) AS of_country
    FROM planes
),
fleets AS (
    SELECT
        airline_iata,
        count(*) AS aircraft,
        count(DISTINCT aircraft_model) AS models,
        first(aircraft_model ORDER BY of_model DESC, aircraft_model) AS main_model,
        first(aircraft_country ORDER BY of_country DESC, aircraft_country) AS main_country
    FROM tallied
    GROUP BY airline_iata
)
SELECT
    *,
    (
        SELECT count(*) FROM planes p
        WHERE p.airline_iata = f.airline_iata AND p.aircraft_country <> f.main_country
    ) AS foreign_aircraft
FROM fleets f
