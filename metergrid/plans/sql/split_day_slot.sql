-- Every reading with its calendar day and ten-minute slot.
SELECT reading_id, sensor, CAST(ts AS DATE) AS day, CAST((hour(ts) * 60 + minute(ts)) // 10 AS INTEGER) AS slot, value
FROM readings
