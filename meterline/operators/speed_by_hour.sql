-- Per pickup hour: trips, mean stored speed, duration and distance.
SELECT pickup_hour, COUNT(*) AS trips,
       CAST(SUM(avg_speed_mph) AS DOUBLE) / NULLIF(COUNT(avg_speed_mph), 0) AS average_speed_mph,
       CAST(SUM(trip_duration_sec) AS DOUBLE) / NULLIF(COUNT(trip_duration_sec), 0) AS average_duration_sec,
       CAST(SUM(trip_distance) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS average_distance
FROM kept_trips GROUP BY 1 ORDER BY 1
