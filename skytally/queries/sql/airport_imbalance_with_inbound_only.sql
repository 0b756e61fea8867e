WITH details AS (FROM flights_detailed),
{{corrected}},
kept AS (FROM corrected WHERE is_kept),
outbound AS (SELECT origin_airport_iata AS iata, count(*) AS n FROM kept GROUP BY ALL),
inbound AS (SELECT destination_airport_iata AS iata, count(*) AS n FROM kept GROUP BY ALL)
SELECT
    name,
    coalesce(outbound.n, 0) AS departures,
    coalesce(inbound.n, 0) AS arrivals,
    abs(departures - arrivals) AS diff
FROM outbound FULL JOIN inbound USING (iata) JOIN airports USING (iata)
ORDER BY diff DESC
