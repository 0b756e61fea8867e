SELECT
    run_ts,
    count(DISTINCT flight_id) AS requests,
    count(DISTINCT flight_id) FILTER (outcome = 'ok') AS fetched,
    requests - fetched AS missing,
    count(*) FILTER (outcome <> 'ok') AS failures,
    sum(if(outcome = 'ok', 0, 1 << attempt))::BIGINT AS backoff_seconds
FROM (SELECT DISTINCT * FROM landed_details WHERE attempt BETWEEN 1 AND 5)
GROUP BY run_ts
