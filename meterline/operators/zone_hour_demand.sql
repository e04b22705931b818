-- Per (pickup zone of the dimension, pickup hour): trips and mean stored fare and tip percent.
SELECT t.pu_location_id AS location_id, t.pickup_hour, COUNT(*) AS trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / NULLIF(COUNT(t.fare_amount), 0) AS average_fare,
       CAST(SUM(t.tip_pct) AS DOUBLE) / NULLIF(COUNT(t.tip_pct), 0) AS average_tip_percent
FROM kept_trips t
WHERE t.pu_location_id IN (SELECT location_id FROM zone_listing)
GROUP BY 1, 2 ORDER BY 1, 2
