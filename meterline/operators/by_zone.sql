-- Demand per pickup zone of the zone dimension, busiest first.
SELECT z.location_id, z.zone, z.borough,
       COUNT(*) AS trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / NULLIF(COUNT(t.fare_amount), 0) AS average_fare,
       CAST(SUM(t.tip_pct) AS DOUBLE) / NULLIF(COUNT(t.tip_pct), 0) AS average_tip_percent
FROM kept_trips t
JOIN zone_listing z ON z.location_id = t.pu_location_id
GROUP BY z.location_id, z.zone, z.borough
ORDER BY trips DESC, z.location_id
