-- Trips whose fare lies more than five times the route's usual spread above its median fare.
SELECT pickup_datetime, dropoff_datetime, vendor_id, pu_location_id, do_location_id, rate_code_id, trip_distance, fare_amount,
       usual_fare, spread, route_trips
FROM (
  SELECT *, median(abs(fare_amount - usual_fare)::DECIMAL(12, 3)) OVER (PARTITION BY pu_location_id, do_location_id, rate_code_id) AS spread
  FROM (
    SELECT *, median(fare_amount::DECIMAL(12, 3)) OVER (PARTITION BY pu_location_id, do_location_id, rate_code_id) AS usual_fare,
           COUNT(*) OVER (PARTITION BY pu_location_id, do_location_id, rate_code_id) AS route_trips
    FROM kept_trips
    WHERE fare_amount IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  )
)
WHERE fare_amount - usual_fare > 5 * spread
ORDER BY ALL
