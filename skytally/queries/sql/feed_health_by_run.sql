SELECT
    run_ts,
    date_sub('second', lag(run_ts) OVER (ORDER BY run_ts), run_ts) AS gap_seconds,
    coalesce(gap_seconds > 1200, false) AS after_outage,
    count(DISTINCT id) AS flights,
    count(*) - count(DISTINCT id) AS repeated_rows,
    count(DISTINCT id) FILTER (position_time IS NULL OR epoch(run_ts) - position_time > 300)
        AS stale_flights,
    count(DISTINCT id) FILTER (is_detailed) AS detailed_flights
FROM flights
LEFT JOIN (SELECT DISTINCT id, run_ts, true AS is_detailed FROM flights_detailed) USING (id, run_ts)
GROUP BY run_ts
