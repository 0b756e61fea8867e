WITH {{latest}}
SELECT id, min(id) OVER trip AS trip_id, count(*) OVER trip AS trip_size
FROM latest
WINDOW trip AS (
    PARTITION BY
        registration,
        origin,
        departure,
        CASE
            WHEN registration NOT IN ('', 'N/A') AND origin NOT IN ('', 'N/A') AND departure > 0
            THEN NULL ELSE id
        END
)
