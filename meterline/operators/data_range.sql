-- Earliest and latest pickup as ISO text, microseconds only when not zero.
SELECT
  strftime(min(pickup_datetime), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(min(pickup_datetime)) % 1000000 <> 0
            THEN '.' || lpad(CAST(epoch_us(min(pickup_datetime)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS "start",
  strftime(max(pickup_datetime), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(max(pickup_datetime)) % 1000000 <> 0
            THEN '.' || lpad(CAST(epoch_us(max(pickup_datetime)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS "end"
FROM kept_trips
