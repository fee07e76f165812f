-- Stored map entries keyed off the ten-minute grid.
WITH c AS (SELECT row_key, 1 AS channel, measure1 AS m FROM stored_days
           UNION ALL SELECT row_key, 2, measure2 FROM stored_days),
e AS (SELECT row_key, channel, unnest(map_keys(m)) AS time_key, unnest(map_values(m)) AS value FROM c WHERE m IS NOT NULL)
SELECT row_key, CAST(channel AS INTEGER) AS channel, time_key, value,
       CASE WHEN regexp_full_match(time_key, '([01][0-9]|2[0-3]):[0-5][0-9]')
            THEN CAST((CAST(substr(time_key, 1, 2) AS INTEGER) * 60 + CAST(substr(time_key, 4, 2) AS INTEGER)) // 10 AS INTEGER) END AS slot
FROM e WHERE NOT list_contains(list_transform(range(144), lambda i: lpad(CAST(i // 6 AS VARCHAR), 2, '0') || ':' || CAST((i % 6) * 10 AS VARCHAR) || CASE WHEN i % 6 = 0 THEN '0' ELSE '' END), time_key)
