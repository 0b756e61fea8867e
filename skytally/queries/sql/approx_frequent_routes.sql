SELECT origin_airport_iata, destination_airport_iata, count(*) AS estimated_rows
FROM flights
WHERE origin_airport_iata NOT IN ('', 'N/A') AND destination_airport_iata NOT IN ('', 'N/A')
GROUP BY origin_airport_iata, destination_airport_iata
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
