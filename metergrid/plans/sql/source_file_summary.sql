-- Per delivery file: rows, repeats, meters, time range, late readings.
SELECT source_file, count(*) AS rows, count(DISTINCT reading_id) AS distinct_ids, count(DISTINCT sensor) AS sensors,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) - count(DISTINCT reading_id) AS repeated,
       count(DISTINCT reading_id) FILTER (WHERE CAST(received_at AS DATE) > CAST(ts AS DATE) + 1) AS late
FROM readings GROUP BY source_file
