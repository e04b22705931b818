-- Trips, mean stored fare and mean duration between pickup and dropoff boroughs of the dimension.
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough, COUNT(*) AS trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / NULLIF(COUNT(t.fare_amount), 0) AS average_fare,
       CAST(SUM(t.trip_duration_sec) AS DOUBLE) / NULLIF(COUNT(t.trip_duration_sec), 0) AS average_duration_sec
FROM kept_trips t
JOIN zone_listing pz ON pz.location_id = t.pu_location_id
JOIN zone_listing dz ON dz.location_id = t.do_location_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
