SELECT
    nullif(latitude, '') AS latitude,
    nullif(longitude, '') AS longitude,
    nullif(altitude, '') AS altitude,
    nullif(name, '') AS name,
    nullif(icao, '') AS icao,
    nullif(iata, '') AS iata,
    nullif(country, '') AS country
FROM airports
