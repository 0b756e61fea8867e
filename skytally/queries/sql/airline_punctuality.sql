WITH {{latest}}
SELECT
    airline_iata,
    count(*) AS flights,
    avg((delay <= 900)::INTEGER) AS on_time_share,
    avg(delay) AS mean_delay,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_delay
FROM (SELECT *, actual_arrival - arrival AS delay FROM latest)
WHERE airline_iata NOT IN ('', 'N/A') AND arrival > 0 AND actual_arrival > 0
GROUP BY airline_iata
