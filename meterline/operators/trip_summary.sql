-- Headline figures: trip count and mean fare and distance, 2 decimals; a mean of exactly 0 is reported as null.
SELECT COUNT(*) AS total_trips,
       round(NULLIF(CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(COUNT(fare_amount), 0), 0), 2) AS average_fare,
       round(NULLIF(CAST(SUM(trip_distance) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0), 0), 2) AS average_distance
FROM kept_trips
