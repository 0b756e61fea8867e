SELECT
    run_ts,
    strftime(run_ts, 'ingest/Flights/%Y-%m/%Y-%m-%d/flights_%Y%m%d%H%M%S.parquet') AS snapshot_name,
    count(*) AS row_count
FROM flights
GROUP BY run_ts
