-- Per rate code (null its own row): description, trips, mean fare, distance and fare per mile.
SELECT t.rate_code_id, c.description, COUNT(*) AS trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / NULLIF(COUNT(t.fare_amount), 0) AS average_fare,
       CAST(SUM(t.trip_distance) AS DOUBLE) / NULLIF(COUNT(t.trip_distance), 0) AS average_distance,
       CAST(SUM(t.fare_per_mile) AS DOUBLE) / NULLIF(COUNT(t.fare_per_mile), 0) AS average_fare_per_mile
FROM kept_trips t
LEFT JOIN (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'), (5, 'Negotiated fare'),
                  (6, 'Group ride'), (99, 'Unknown'))
  AS c(rate_code_id, description) ON c.rate_code_id = t.rate_code_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST
