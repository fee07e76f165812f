-- Raw ids that become a well-formed meter id once trimmed and upper-cased.
SELECT sensor AS raw_id, upper(trim(sensor)) AS canonical_id, count(DISTINCT reading_id) AS readings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM readings
WHERE NOT regexp_full_match(sensor, 'DG[0-9]{7}') AND regexp_full_match(upper(trim(sensor)), 'DG[0-9]{7}')
GROUP BY sensor
