SELECT id, run_ts, registration, prefix, nation AS aircraft_country
FROM flights
LEFT JOIN registration_prefixes ON registration <> 'N/A' AND starts_with(registration, prefix)
QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY length(prefix) DESC) = 1
