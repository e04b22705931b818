-- Hourly demand per pickup borough of the zone dimension: trips, mean stored fare and tip percent.
SELECT z.borough, t.pickup_hour,
       COUNT(*) AS trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / NULLIF(COUNT(t.fare_amount), 0) AS average_fare,
       CAST(SUM(t.tip_pct) AS DOUBLE) / NULLIF(COUNT(t.tip_pct), 0) AS average_tip_percent
FROM kept_trips t
JOIN zone_listing z ON z.location_id = t.pu_location_id
GROUP BY z.borough, t.pickup_hour
ORDER BY z.borough NULLS FIRST, t.pickup_hour
