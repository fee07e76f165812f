-- Replica 1, channel 1 of the store as sorted 144-slot profiles.
SELECT substr(sensor, 2) AS sensor, day, list_transform(list_transform(range(144), lambda i: lpad(CAST(i // 6 AS VARCHAR), 2, '0') || ':' || CAST((i % 6) * 10 AS VARCHAR) || CASE WHEN i % 6 = 0 THEN '0' ELSE '' END), lambda k: measure1[k]) AS values
FROM stored_days WHERE replica = 1 AND starts_with(sensor, '1DG') AND measure1 IS NOT NULL
ORDER BY sensor, day
