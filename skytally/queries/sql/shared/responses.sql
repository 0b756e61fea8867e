-- Each detail response once; `doc` is its body if the response is accepted.
responses AS (
    SELECT
        *,
        CASE WHEN outcome = 'ok' AND json_valid(body) THEN
            CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN body::JSON END
        END AS doc
    FROM (SELECT DISTINCT * FROM landed_details)
)
