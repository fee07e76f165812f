-- Slots of each sensor-day in the feed, the raw lines, the store and the legacy extracts.
WITH parts AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f FROM reading_lines
), raw AS (
  SELECT file_name, line_no, f[1] AS sensor, try_cast(f[2] AS TIMESTAMP) AS ts, try_cast(f[3] AS DOUBLE) AS value FROM parts
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '\d{4}-\d\d-\d\d \d\d:\d\d') AND regexp_full_match(f[3], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
), wide AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM profile_lines WHERE NOT starts_with(line, 'Sensor')
), latest AS (
  SELECT f[1] AS sensor, try_cast(f[2] AS DATE) AS day, f[3:] AS v FROM wide WHERE len(f) = 146 AND try_cast(f[2] AS DATE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f[1], f[2] ORDER BY file_name DESC, line_no DESC) = 1
), stored AS (
  SELECT sensor[2:] AS sensor, day, unnest(map_entries(measure1)) AS e FROM stored_days WHERE replica = 1 AND sensor IS NOT NULL
), cells AS (
  SELECT 'feed' AS source, sensor, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, max_by(value, reading_id) AS value FROM readings WHERE value IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'lines', sensor, ts::DATE, (hour(ts) * 60 + minute(ts)) // 10 AS slot, max_by(value, (file_name, line_no)) FROM raw WHERE ts IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'store', sensor, day, e.key[1:2]::INT * 6 + e.key[4:4]::INT, e.value FROM stored WHERE regexp_full_match(e.key, '([01]\d|2[0-3]):[0-5]0') AND e.value IS NOT NULL
  UNION ALL
  SELECT 'extracts', sensor, day, s, try_cast(v[s + 1] AS DOUBLE) FROM latest, range(144) r(s) WHERE try_cast(v[s + 1] AS DOUBLE) IS NOT NULL
), slots AS (
  SELECT sensor, day, slot, count(*) FILTER (source = 'feed') AS feed, count(*) FILTER (source = 'lines') AS lines, count(*) FILTER (source = 'store') AS store,
    count(*) FILTER (source = 'extracts') AS extracts, CASE WHEN count(*) > 1 THEN max(value) - min(value) END AS apart
  FROM cells GROUP BY ALL
)
SELECT sensor, day, sum(feed)::INT AS feed, sum(lines)::INT AS lines, sum(store)::INT AS store, sum(extracts)::INT AS extracts,
  count(apart)::INT AS shared, (count(*) FILTER (apart > 0))::INT AS differing, max(apart) AS spread
FROM slots GROUP BY sensor, day
HAVING (sum(feed) > 0)::INT + (sum(lines) > 0)::INT + (sum(store) > 0)::INT + (sum(extracts) > 0)::INT >= 2
