-- Each day's mean distance from the sensor's median per weekday and slot.
WITH cells AS (
  SELECT sensor, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, max_by(value, reading_id) AS value
  FROM readings WHERE value IS NOT NULL GROUP BY ALL
), typical AS (
  SELECT *, median(value) OVER (PARTITION BY sensor, dayofweek(day), slot) AS typical FROM cells
), days AS (
  SELECT sensor, day, count(*)::INT AS n, avg(abs(value - typical)) AS deviation FROM typical GROUP BY ALL
)
SELECT *, median(deviation) OVER (PARTITION BY sensor) AS usual, deviation > 3 * median(deviation) OVER (PARTITION BY sensor) AS unusual FROM days
