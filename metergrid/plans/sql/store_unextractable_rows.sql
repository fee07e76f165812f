-- Stored rows the extract cannot return.
SELECT row_key, sensor, replica,
       CASE WHEN sensor IS NULL THEN 'null_sensor' ELSE 'foreign_id' END AS reason
FROM stored_days WHERE sensor IS NULL OR NOT starts_with(sensor, CAST(replica AS VARCHAR) || 'DG')
