-- Recomputed salt bucket and row key of each stored row.
WITH b AS (SELECT row_key, sensor, day, CAST(list_reduce(list_prepend(0::BIGINT, list_transform(string_split(sensor || strftime(day, '%Y-%m-%d'), ''), lambda c: unicode(c)::BIGINT)), lambda h, c: (h * 31 + c) % 2147483648) % 3 AS INTEGER) AS bucket FROM stored_days WHERE sensor IS NOT NULL)
SELECT row_key, bucket, CAST(bucket AS VARCHAR) || '#' || sensor || '#' || strftime(day, '%Y-%m-%d') AS computed_key,
       (CAST(bucket AS VARCHAR) || '#' || sensor || '#' || strftime(day, '%Y-%m-%d')) = row_key AS matches
FROM b
