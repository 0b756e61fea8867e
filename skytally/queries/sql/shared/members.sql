-- The top-level members of the accepted `responses`, with their JSON types.
members AS (
    SELECT
        response_id,
        member.key AS field,
        CASE member.type
            WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'float'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            ELSE lower(member.type)
        END AS value_type,
        member.value ->> '$' AS value
    FROM responses, json_each(doc) AS member
)
