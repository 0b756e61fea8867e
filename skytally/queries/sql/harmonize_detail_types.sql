WITH {{responses}},
{{members}},
conflicts AS (SELECT field FROM members GROUP BY field HAVING count(DISTINCT value_type) > 1),
cells AS (
    SELECT response_id, unnest((SELECT list(field) FROM conflicts)) AS field
    FROM responses
    WHERE doc IS NOT NULL
)
SELECT response_id, field, value FROM cells LEFT JOIN members USING (response_id, field)
