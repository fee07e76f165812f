-- Readings with a malformed id, no value or an out-of-range value.
WITH d AS (SELECT DISTINCT reading_id, sensor, value FROM readings),
r AS (SELECT reading_id, sensor, value,
        CASE WHEN sensor IS NULL OR NOT regexp_full_match(sensor, 'DG[0-9]{7}') THEN 'bad_sensor'
             WHEN value IS NULL THEN 'null_value'
             WHEN value < 0 OR value > 1000 THEN 'out_of_range' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
