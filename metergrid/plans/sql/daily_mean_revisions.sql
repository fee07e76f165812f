-- Each day's mean from the readings received within 0 to 7 days after it.
WITH sent AS (
  SELECT *, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot FROM readings WHERE value IS NOT NULL
), final AS (
  SELECT sensor, day, slot, max_by(value, reading_id) AS value FROM sent GROUP BY ALL
), known AS (
  SELECT sensor, day, slot, wait::INT AS wait, max_by(value, reading_id) AS value
  FROM sent, range(8) w(wait) WHERE received_at < day + (wait + 1)::INT GROUP BY ALL
), held AS (
  SELECT sensor, day, count(*) AS slots FROM final GROUP BY ALL
)
SELECT sensor, day, wait, count(*)::INT AS n, avg(k.value) AS day_mean, count(*) = any_value(slots) AND bool_and(k.value = f.value) AS settled
FROM known k JOIN final f USING (sensor, day, slot) JOIN held USING (sensor, day) GROUP BY ALL
