-- Every reading copied into replicas 1 to 5 with replica-prefixed ids.
SELECT reading_id, CAST(r AS INTEGER) AS replica, CAST(r AS VARCHAR) || sensor AS sensor, ts, value
FROM readings, range(1, 6) t(r)
