WITH {{responses}},
{{members}}
SELECT
    field,
    coalesce(string_agg(DISTINCT value_type, ',' ORDER BY value_type), '') AS value_types,
    count(value_type) AS value_count,
    count(DISTINCT value_type) > 1 AS conflicting
FROM members
GROUP BY field
