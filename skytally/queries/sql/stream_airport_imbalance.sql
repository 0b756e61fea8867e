WITH periods AS (
    SELECT *, date_trunc('hour', run_ts) - to_hours(unnest([0, 1, 2])) AS window_start FROM flights
)
SELECT
    window_start,
    airport,
    count(DISTINCT id) FILTER (airport = origin_airport_iata) AS departures,
    count(DISTINCT id) FILTER (airport = destination_airport_iata) AS arrivals,
    abs(departures - arrivals) AS diff
FROM (SELECT *, unnest([origin_airport_iata, destination_airport_iata]) AS airport FROM periods)
WHERE airport NOT IN ('', 'N/A')
GROUP BY window_start, airport
