WITH {{entries}},
{{named_codes}}
SELECT code, min(run_ts) AS valid_from, arg_max_null(next_pull, pull) AS valid_to, name
FROM (
    SELECT *, pull - row_number() OVER (PARTITION BY code, name ORDER BY pull) AS stretch
    FROM named_codes
)
GROUP BY code, name, stretch
