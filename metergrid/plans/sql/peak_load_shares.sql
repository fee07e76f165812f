-- Each sensor's load in the slot of the day in which all sensors together draw most.
WITH cells AS (
  SELECT upper(trim(sensor, ' ')) AS sensor, ts::DATE AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, max_by(value, reading_id) AS value
  FROM readings WHERE value BETWEEN 0 AND 1000 GROUP BY ALL
), days AS (
  SELECT sensor, day, avg(value) AS mean, max(value) AS own_peak FROM cells GROUP BY ALL
), loads AS (
  SELECT d.sensor, d.day, s.slot, coalesce(c.value, d.mean) AS load, d.own_peak
  FROM days d CROSS JOIN range(144) s(slot) LEFT JOIN cells c ON c.sensor = d.sensor AND c.day = d.day AND c.slot = s.slot
), totals AS (
  SELECT day, slot, round(sum(load), 6) AS total FROM loads GROUP BY ALL
), peaks AS (
  SELECT * FROM totals
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY total DESC, slot) = 1
)
SELECT sensor, day, printf('%02d:%02d', slot // 6, slot % 6 * 10) AS peak_time, load, load / nullif(total, 0) AS share, own_peak
FROM loads JOIN peaks USING (day, slot)
