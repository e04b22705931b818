-- Hourly demand over the whole fact: trips and mean stored fare and tip percent per pickup hour.
SELECT pickup_hour,
       COUNT(*) AS trips,
       CAST(SUM(fare_amount) AS DOUBLE) / COUNT(fare_amount) AS average_fare,
       CAST(SUM(tip_pct) AS DOUBLE) / NULLIF(COUNT(tip_pct), 0) AS average_tip_percent
FROM kept_trips
GROUP BY pickup_hour
ORDER BY pickup_hour
