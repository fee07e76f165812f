-- Readings, filled slots and the busiest slot per sensor-day.
WITH s AS (SELECT sensor, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot,
                  count(DISTINCT reading_id) AS n
           FROM readings GROUP BY ALL)
SELECT sensor, day, CAST(sum(n) AS BIGINT) AS readings, CAST(count(*) AS INTEGER) AS slots, max(n) AS max_per_slot
FROM s GROUP BY sensor, day
