WITH details AS (FROM flights_detailed),
{{corrected}}
SELECT aircraft_manufacturer, count(*) AS number_of_flights
FROM corrected
WHERE is_kept AND aircraft_manufacturer <> 'N/A'
GROUP BY aircraft_manufacturer
ORDER BY number_of_flights DESC
