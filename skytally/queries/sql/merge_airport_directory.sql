WITH {{entries}},
sides AS (
    SELECT 'stored' AS side, iata, name, icao, country, latitude, longitude, altitude FROM airports
    UNION ALL
    SELECT 'incoming', code, name, icao, country, latitude, longitude, altitude
    FROM newest_entries
    WHERE feed = 'Airports'
),
chosen AS (
    FROM sides
    WHERE iata NOT IN ('', 'N/A')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, iata ORDER BY name, icao, country, latitude, longitude, altitude
    )
)
SELECT
    iata,
    CASE
        WHEN side = 'stored' THEN 'retired'
        WHEN count(*) OVER (PARTITION BY iata) = 1 THEN 'inserted'
        WHEN count(*) OVER same_values = 2 THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    name, icao, country, latitude, longitude, altitude
FROM chosen
WINDOW same_values AS (PARTITION BY iata, name, icao, country, latitude, longitude, altitude)
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY side) = 1
