SELECT
    if(registration LIKE '%-%', split_part(registration, '-', 1), left(registration, 2)) AS mark,
    count(DISTINCT registration) AS aircraft,
    count(*) AS positions,
    min(registration) AS example
FROM flights
WHERE registration NOT IN ('', 'N/A')
    AND NOT EXISTS (FROM registration_prefixes WHERE starts_with(registration, prefix))
GROUP BY mark
