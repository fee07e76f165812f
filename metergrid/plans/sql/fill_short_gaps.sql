-- Gaps of up to six slots between two values take the straight line between them.
WITH cells AS (
  SELECT sensor, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, max_by(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT sensor, (day - DATE '1970-01-01') * 144 + slot AS place, value FROM cells
), gaps AS (
  SELECT *, lead(place) OVER w - place AS step, lead(value) OVER w AS following FROM placed WINDOW w AS (PARTITION BY sensor ORDER BY place)
), every_slot AS (
  SELECT sensor, place, value, 0 AS filled FROM gaps
  UNION ALL
  SELECT sensor, place + i, value + (following - value) * i / step, 1 FROM gaps, range(1, 7) AS r(i) WHERE step BETWEEN 2 AND 7 AND i < step
), days AS (
  SELECT sensor, DATE '1970-01-01' + (place // 144)::INT AS day, map_from_entries(list({'k': place % 144, 'v': value})) AS by_slot, sum(1 - filled)::INT AS observed, sum(filled)::INT AS filled
  FROM every_slot GROUP BY ALL
)
SELECT sensor, day, list_transform(range(144), lambda i: by_slot[i]) AS values, observed, filled FROM days
