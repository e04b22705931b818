-- Each kept trip once for every clock hour that it touches.
spans AS (
  SELECT pickup_datetime AS started, dropoff_datetime AS ended,
         unnest(generate_series(date_trunc('hour', pickup_datetime), date_trunc('hour', dropoff_datetime - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM kept_trips
)
