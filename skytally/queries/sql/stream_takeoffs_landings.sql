SELECT
    id,
    run_ts,
    lag(run_ts) OVER history AS previous_run_ts,
    if(on_ground = 0, 'takeoff', 'landing') AS event,
    if(on_ground = 0, origin_airport_iata, destination_airport_iata) AS airport
FROM (SELECT DISTINCT * FROM flights WHERE on_ground IN (0, 1))
WINDOW history AS (PARTITION BY id ORDER BY run_ts)
QUALIFY on_ground <> lag(on_ground) OVER history
