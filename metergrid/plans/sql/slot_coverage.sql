-- Per sensor: observed and complete days, filled slots and coverage of its span.
WITH cells AS (
  SELECT DISTINCT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot
  FROM readings WHERE value IS NOT NULL),
d AS (SELECT sensor, day, count(*) AS filled FROM cells GROUP BY sensor, day)
SELECT sensor, min(day) AS first_day, max(day) AS last_day, count(*) AS observed_days,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS span_days,
       count(*) FILTER (WHERE filled = 144) AS complete_days,
       CAST(sum(filled) AS BIGINT) AS filled_slots,
       sum(filled) / ((max(day) - min(day) + 1) * 144.0) AS coverage
FROM d GROUP BY sensor
