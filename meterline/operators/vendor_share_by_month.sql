-- Per pickup month and vendor code: vendor name, trips, revenue and share of the month's trips.
SELECT p.pickup_month, p.vendor_id, v.name AS vendor_name, p.trips, p.revenue,
       CAST(p.trips AS DOUBLE) / SUM(p.trips) OVER (PARTITION BY p.pickup_month) AS trip_share
FROM (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, vendor_id,
         COUNT(*) AS trips, SUM(total_amount) AS revenue
  FROM kept_trips GROUP BY 1, 2
) p
LEFT JOIN (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.')) AS v(vendor_id, name) ON v.vendor_id = p.vendor_id
ORDER BY 1, 2 NULLS LAST
