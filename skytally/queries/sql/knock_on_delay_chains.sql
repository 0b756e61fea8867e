WITH {{latest}},
flown AS (
    SELECT
        id,
        registration,
        row_number() OVER rotation AS place,
        coalesce(
            departure > 0 AND actual_departure - departure > 900
                AND lag(arrival > 0 AND actual_arrival - arrival > 900) OVER rotation
                AND origin NOT IN ('', 'N/A') AND origin = lag(destination) OVER rotation,
            false
        ) AS is_inherited
    FROM latest
    WHERE registration NOT IN ('', 'N/A') AND actual_departure > 0
    WINDOW rotation AS (PARTITION BY registration ORDER BY actual_departure, id)
)
SELECT f.id, f.registration, r.id AS root_id, f.place - r.place AS depth
FROM (FROM flown WHERE is_inherited) f
ASOF JOIN (FROM flown WHERE NOT is_inherited) r
    ON f.registration = r.registration AND f.place > r.place
