-- Sensor-days whose copies differ from replica 1, channel 1 (replicas 1 and 2, channels 1 and 2).
WITH s AS (
  SELECT CASE WHEN starts_with(sensor, CAST(replica AS VARCHAR)) THEN substr(sensor, length(CAST(replica AS VARCHAR)) + 1) ELSE sensor END AS base,
         day, replica, measure1, measure2
  FROM stored_days WHERE sensor IS NOT NULL),
k AS (SELECT DISTINCT base, day FROM s),
r AS (SELECT k.base, k.day, coalesce(list_sort(map_entries(s.measure1)), list_sort(map_entries(MAP {'': 0.0}))[1:0]) AS ref
      FROM k LEFT JOIN s ON s.base = k.base AND s.day = k.day AND s.replica = 1),
g AS (SELECT * FROM (VALUES (1, 2), (2, 1), (2, 2)) t(replica, channel)),
x AS (SELECT r.base, r.day, g.replica, g.channel, r.ref, s.replica AS present,
             CASE g.channel WHEN 1 THEN s.measure1 ELSE s.measure2 END AS m
      FROM r CROSS JOIN g LEFT JOIN s ON s.base = r.base AND s.day = r.day AND s.replica = g.replica),
y AS (SELECT base AS sensor, day, CAST(replica AS INTEGER) AS replica, CAST(channel AS INTEGER) AS channel,
             CASE WHEN present IS NULL THEN 'missing_row' WHEN m IS NULL THEN 'null_channel'
                  WHEN list_sort(map_entries(m)) <> ref THEN 'different' END AS issue
      FROM x)
SELECT * FROM y WHERE issue IS NOT NULL
