-- The name of each airline code in each pull of `entries`.
pulls AS (
    SELECT
        run_ts,
        row_number() OVER (ORDER BY run_ts) AS pull,
        lead(run_ts) OVER (ORDER BY run_ts) AS next_pull
    FROM (SELECT DISTINCT run_ts FROM entries WHERE feed = 'Airlines')
),
named_codes AS (
    SELECT code, run_ts, pull, next_pull, min(name) AS name
    FROM entries JOIN pulls USING (run_ts)
    WHERE feed = 'Airlines'
        AND code NOT IN ('', 'N/A')
        AND json_type(doc, '$.Code') = 'VARCHAR'
        AND json_type(doc, '$.Name') = 'VARCHAR'
    GROUP BY ALL
)
