WITH {{entries}}
SELECT * EXCLUDE (doc) FROM entries
