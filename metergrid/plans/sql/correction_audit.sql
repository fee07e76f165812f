-- Sensor-instants sent under at least two reading_ids.
WITH d AS (SELECT DISTINCT reading_id, sensor, ts, value, received_at FROM readings)
SELECT sensor, ts, count(*) AS versions, (list(value ORDER BY reading_id))[1] AS first_value,
       (list(value ORDER BY reading_id))[-1] AS final_value,
       (count(DISTINCT coalesce(CAST(value AS VARCHAR), 'null')) > 1) AS changed,
       arg_max(received_at, reading_id) AS last_received
FROM d GROUP BY sensor, ts HAVING count(*) >= 2
