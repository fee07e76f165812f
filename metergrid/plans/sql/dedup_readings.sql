-- One row per reading_id with its copy count.
SELECT reading_id, any_value(sensor) AS sensor, any_value(ts) AS ts, any_value(value) AS value,
       any_value(source_file) AS source_file, any_value(received_at) AS received_at, count(*) AS copies
FROM readings GROUP BY reading_id
