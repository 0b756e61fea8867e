SELECT DISTINCT f.id, f.run_ts, d.run_ts AS detail_run_ts, d.aircraft_model
FROM flights f
LEFT JOIN flights_detailed d
    ON d.id = f.id AND d.run_ts BETWEEN f.run_ts AND f.run_ts + INTERVAL 1800 SECOND
