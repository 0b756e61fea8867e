SELECT
    cell_degrees,
    floor(latitude / cell_degrees)::INTEGER AS cell_row,
    floor(longitude / cell_degrees)::INTEGER AS cell_column,
    count(*) AS positions,
    count(DISTINCT id) AS flights,
    avg(altitude) AS mean_altitude
FROM (SELECT DISTINCT *, unnest([1, 5, 30]) AS cell_degrees FROM flights)
WHERE on_ground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
