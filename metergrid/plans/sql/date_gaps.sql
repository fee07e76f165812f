-- Runs of unobserved days between observed days of a sensor.
WITH d AS (SELECT DISTINCT sensor, CAST(ts AS DATE) AS day FROM readings WHERE value IS NOT NULL),
n AS (SELECT sensor, day, lead(day) OVER (PARTITION BY sensor ORDER BY day) AS next_day FROM d)
SELECT sensor, CAST(day + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(next_day - day - 1 AS INTEGER) AS missing_days
FROM n WHERE next_day - day > 1
