-- Latest arrival per sensor, day and ten-minute slot.
WITH cells AS (
  SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
         arg_max(value, reading_id) AS value, max(reading_id) AS reading_id
  FROM readings WHERE value IS NOT NULL
  GROUP BY sensor, CAST(ts AS DATE), (hour(ts) * 60 + minute(ts)) // 10
)
SELECT sensor, day, CAST(slot AS INTEGER) AS slot, value, reading_id FROM cells
