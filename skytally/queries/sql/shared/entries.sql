-- The landed directory entries that are JSON objects, as text.
entries AS (
    SELECT
        entry_id,
        run_ts,
        feed,
        doc ->> if(feed = 'Airports', 'iata', 'Code') AS code,
        doc ->> if(feed = 'Airports', 'name', 'Name') AS name,
        doc ->> if(feed = 'Airports', 'icao', 'ICAO') AS icao,
        if(feed = 'Airports', doc ->> 'country', NULL) AS country,
        if(feed = 'Airports', doc ->> 'latitude', NULL) AS latitude,
        if(feed = 'Airports', doc ->> 'longitude', NULL) AS longitude,
        if(feed = 'Airports', doc ->> 'altitude', NULL) AS altitude,
        doc
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM landed_directories)
    WHERE feed IN ('Airports', 'Airlines') AND json_type(doc) = 'OBJECT'
),
newest_entries AS (FROM entries QUALIFY run_ts = max(run_ts) OVER (PARTITION BY feed))
