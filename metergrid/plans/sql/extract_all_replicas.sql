-- Every replica and channel of the store as profiles.
WITH c AS (SELECT replica, 1 AS channel, sensor, day, measure1 AS m FROM stored_days
           UNION ALL SELECT replica, 2, sensor, day, measure2 FROM stored_days)
SELECT replica, CAST(channel AS INTEGER) AS channel,
       CASE WHEN starts_with(sensor, CAST(replica AS VARCHAR)) THEN substr(sensor, length(CAST(replica AS VARCHAR)) + 1) ELSE sensor END AS sensor,
       day, list_transform(list_transform(range(144), lambda i: lpad(CAST(i // 6 AS VARCHAR), 2, '0') || ':' || CAST((i % 6) * 10 AS VARCHAR) || CASE WHEN i % 6 = 0 THEN '0' ELSE '' END), lambda k: m[k]) AS values
FROM c WHERE sensor IS NOT NULL AND m IS NOT NULL
