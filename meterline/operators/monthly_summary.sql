-- Per pickup month: trips, mean stored fare and distance, inter-borough and weekend trips.
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS trips,
       CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(COUNT(fare_amount), 0) AS average_fare,
       CAST(SUM(trip_distance) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS average_distance,
       COUNT(*) FILTER (WHERE is_inter_borough) AS inter_borough_trips,
       COUNT(*) FILTER (WHERE is_weekend) AS weekend_trips
FROM kept_trips GROUP BY 1 ORDER BY 1
