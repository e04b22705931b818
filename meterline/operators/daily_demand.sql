-- Daily demand: trips and mean fare, distance and tip percent per pickup date.
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       COUNT(*) AS trips,
       CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(COUNT(fare_amount), 0) AS average_fare,
       CAST(SUM(trip_distance) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS average_distance,
       CAST(SUM(tip_pct) AS DOUBLE) / NULLIF(COUNT(tip_pct), 0) AS average_tip_percent
FROM kept_trips
GROUP BY 1
ORDER BY 1
