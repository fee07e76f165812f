-- Late readings per measurement day.
WITH d AS (SELECT DISTINCT reading_id, ts, received_at FROM readings)
SELECT CAST(ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(ts AS DATE) + 1) AS late,
       max(CAST(floor(epoch_us(received_at) / 1000000.0 - epoch_us(ts) / 1000000.0) AS BIGINT)) AS max_lateness_s,
       CAST(max(CAST(received_at AS DATE) - CAST(ts AS DATE)) AS INTEGER) AS late_days_max
FROM d GROUP BY CAST(ts AS DATE)
