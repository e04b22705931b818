-- Per (is_weekend, pickup hour): trips, distinct pickup dates, trips per day, mean stored fare.
SELECT is_weekend, pickup_hour, COUNT(*) AS trips,
       COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS days,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS trips_per_day,
       CAST(SUM(fare_amount) AS DOUBLE) / NULLIF(COUNT(fare_amount), 0) AS average_fare
FROM kept_trips GROUP BY 1, 2 ORDER BY 1, 2
